WITH
-- include file_lines
SELECT symbol, date, close, volume, dayoff FROM judged_lines
WHERE status = 'ok'
  AND folder_date <= (SELECT max(folder_date) FROM daily_files WHERE isodow(folder_date) > 5)
UNION ALL
FROM quote_history
