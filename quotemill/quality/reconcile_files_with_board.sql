WITH
-- include file_lines,
-- include board_entries,
from_files AS (
    SELECT DISTINCT ON (symbol, date) symbol, date, close AS file_close, volume AS file_volume
    FROM judged_lines WHERE status = 'ok' ORDER BY volume DESC, close DESC
),
from_board AS (
    SELECT DISTINCT ON (symbol, date) symbol, date, close AS board_close, volume AS board_volume
    FROM board_quotes ORDER BY volume DESC, close DESC
)
SELECT *,
       CASE WHEN board_close IS NULL THEN 'file_only'
            WHEN file_close IS NULL THEN 'board_only'
            WHEN file_close = board_close AND file_volume = board_volume THEN 'match'
            ELSE 'differs' END AS verdict
FROM from_files FULL JOIN from_board USING (symbol, date)
