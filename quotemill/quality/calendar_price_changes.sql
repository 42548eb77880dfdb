WITH
-- include settled_history,
based AS (
    SELECT *, first_value(close) OVER by_symbol AS first_close, [
        last_value(close) OVER (by_symbol RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        last_value(close) OVER (by_symbol RANGE BETWEEN UNBOUNDED PRECEDING AND 7 PRECEDING),
        last_value(close) OVER (by_symbol RANGE BETWEEN UNBOUNDED PRECEDING AND 31 PRECEDING),
        last_value(close) OVER (by_symbol RANGE BETWEEN UNBOUNDED PRECEDING AND 183 PRECEDING),
        last_value(close) OVER (by_symbol RANGE BETWEEN UNBOUNDED PRECEDING AND 365 PRECEDING)
    ] AS bases
    FROM settled
    WHERE close > 0
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY date - DATE '1970-01-01')
)
SELECT symbol, date, close,
       percent[1] AS price_change_in_day, percent[2] AS price_change_in_week,
       percent[3] AS price_change_in_month, percent[4] AS price_change_in_6month,
       percent[5] AS price_change_in_year
FROM (
    SELECT *, [
        (close - coalesce(base, first_close)) / coalesce(base, first_close) * 100 FOR base IN bases
    ] AS percent
    FROM based
)
WHERE dayoff = 'No'
