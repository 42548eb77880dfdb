WITH
-- include board_entries,
runs AS (
    SELECT unnest(generate_series(
        (SELECT max(quote_date) + 1 FROM quote_history),
        (SELECT max(fetched_at)::DATE FROM board_payloads),
        INTERVAL 1 DAY
    ))::DATE AS run_date
)
SELECT run_date,
       if(isodow(run_date) > 5, 'weekend', 'weekday') AS branch,
       (SELECT count(*) FROM board_payloads WHERE fetched_at::DATE = run_date) AS responses,
       (SELECT count(*) FROM board_quotes WHERE date = run_date) AS quotes,
       (SELECT count(*) FROM quote_history) + (
           SELECT count(*) FROM board_quotes WHERE date <= run_date AND date IN (FROM runs)
       ) AS history_rows,
       (
           SELECT count(DISTINCT symbol) FROM board_quotes
           WHERE date = run_date AND isodow(date) <= 5
       ) AS fact_rows
FROM runs
