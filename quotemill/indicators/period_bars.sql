WITH
-- include sessions,
bars AS (
    SELECT symbol, period, date_trunc(period, date)::DATE AS period_start,
           arg_min(close, date) AS open, max(close) AS high, min(close) AS low,
           arg_max(close, date) AS close, sum(if(volume > 0, volume, 0))::BIGINT AS volume,
           count(*) AS sessions
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM sessions)
    GROUP BY ALL
)
SELECT *, (close - lag(close) OVER in_order) / lag(close) OVER in_order * 100 AS price_change
FROM bars
WINDOW in_order AS (PARTITION BY symbol, period ORDER BY period_start)
