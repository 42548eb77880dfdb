WITH
-- include file_lines,
run AS (SELECT max(folder_date) FROM daily_files WHERE isodow(folder_date) <= 5),
stored AS (
    SELECT symbol, date, close, volume, dayoff FROM judged_lines
    WHERE status = 'ok' AND folder_date <= (FROM run)
    UNION ALL
    FROM quote_history
),
-- include settled_quotes,
-- include fact_rows
SELECT * FROM facts WHERE date = (FROM run)
