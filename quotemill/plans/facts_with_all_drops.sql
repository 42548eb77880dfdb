-- include file_lines,
stored AS (
    SELECT symbol, date, close, volume, dayoff FROM judged_lines WHERE status = 'ok'
    UNION ALL
    FROM quote_history
),
-- include settled_quotes,
-- include fact_rows
