WITH
-- include sessions,
troughs AS (
    SELECT DISTINCT ON (symbol) symbol, peak, (peak - close) / peak AS drawdown,
           if(close < peak, date, NULL) AS trough_date
    FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM sessions)
    ORDER BY drawdown DESC, date
)
SELECT symbol, drawdown, max(date) FILTER (date < trough_date AND close = peak) AS peak_date,
       trough_date, min(date) FILTER (date > trough_date AND close >= peak) AS recovery_date
FROM troughs JOIN sessions USING (symbol)
GROUP BY ALL
