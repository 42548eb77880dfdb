WITH
-- include settled_history,
month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date),
                                           INTERVAL 1 MONTH))) AS as_of
    FROM settled
)
SELECT as_of, symbol, date AS last_date, close, volume, dayoff, (as_of - date)::INT AS age_days,
       count(*) OVER (PARTITION BY as_of, symbol) AS history_rows
FROM month_ends JOIN settled ON date <= as_of
QUALIFY date = max(date) OVER (PARTITION BY as_of, symbol)
