WITH
-- include file_lines,
-- include board_entries
SELECT 'line' AS source, file_id AS origin_id, line_no::INT AS position, landed_at AS delivered_at,
       line AS line_text, status AS reason
FROM judged_lines JOIN file_lines USING (file_id, line_no) JOIN daily_files USING (file_id)
WHERE status <> 'ok'
UNION ALL
SELECT 'response', payload_id, 0, fetched_at, NULL, if(http_status = 200, 'unreadable', 'failed')
FROM board_payloads ANTI JOIN readable USING (payload_id)
UNION ALL
SELECT 'entry', payload_id, entry_no::INT, fetched_at, NULL,
       CASE WHEN symbol IS NULL THEN 'invalid_symbol'
            WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?')
                 AND try_cast(trunc(try_cast(price AS DOUBLE) * 1000) AS BIGINT) IS NOT NULL
                THEN 'invalid_lot'
            ELSE 'invalid_price' END
FROM board_entries ANTI JOIN board_quotes USING (payload_id, entry_no)
JOIN board_payloads USING (payload_id)
UNION ALL
SELECT DISTINCT 'correction', quote_id, 0, arrived_at, NULL,
       CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN quote_date IS NULL THEN 'no_date'
            ELSE 'no_positive_close' END
FROM late_quotes
WHERE (symbol IS NOT NULL AND quote_date IS NOT NULL AND close_price > 0) IS NOT TRUE
