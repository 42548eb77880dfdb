WITH
-- include file_lines
SELECT file_id, line_no::INT AS line_no, status, symbol, date, close, volume
FROM judged_lines WHERE status = 'ok'
UNION ALL
SELECT file_id, line_no::INT, status, NULL, NULL, NULL, NULL FROM judged_lines WHERE status <> 'ok'
