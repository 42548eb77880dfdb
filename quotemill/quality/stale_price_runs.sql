WITH
-- include sessions,
marked AS (
    SELECT *, session_no - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS run,
           date = max(date) OVER (PARTITION BY symbol) AS is_last
    FROM sessions
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS sessions, close,
       count(*) FILTER (volume = 0) AS idle_sessions, bool_or(is_last) AS ongoing
FROM marked
GROUP BY symbol, close, run
HAVING count(*) >= 5
