WITH
-- include board_entries,
stored AS (
    SELECT symbol, date, close, volume, dayoff FROM board_quotes UNION ALL FROM quote_history
),
-- include settled_quotes,
-- include fact_rows
SELECT * FROM facts
WHERE isodow(date) <= 5 AND date = (SELECT max(fetched_at)::DATE FROM board_payloads)
