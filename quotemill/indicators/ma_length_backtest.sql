WITH
-- include sessions,
signals AS (
    SELECT *, lead(close) OVER in_order AS next_close,
           next_close IS NOT NULL
               AND close::HUGEINT * count(*) OVER (in_order ROWS ma_length PRECEDING)
                   >= sum(close) OVER (in_order ROWS ma_length PRECEDING) AS held
    FROM (SELECT *, unnest([5, 10, 20, 50, 100, 200]) AS ma_length FROM sessions)
    WINDOW in_order AS (PARTITION BY symbol, ma_length ORDER BY date)
)
SELECT symbol, ma_length, count(*) FILTER (held) AS held_sessions,
       count(*) FILTER (held AND NOT was_held) AS entries,
       product(if(held, next_close / close, 1)) AS timed_growth,
       arg_max(close, date) / arg_min(close, date) AS hold_growth
FROM (
    SELECT *, lag(held, 1, false) OVER (PARTITION BY symbol, ma_length ORDER BY date) AS was_held
    FROM signals
)
GROUP BY ALL
