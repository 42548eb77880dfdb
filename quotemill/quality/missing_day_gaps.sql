WITH
-- include settled_history,
missing AS (
    SELECT symbol, date AS last_seen,
           unnest(range(date + 1, next_date, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date FROM settled)
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days,
       (count(*) FILTER (isodow(day) <= 5))::INT AS missing_weekdays,
       (count(*) FILTER (day NOT IN (SELECT date FROM settled)))::INT AS outage_days
FROM missing
GROUP BY symbol, last_seen
