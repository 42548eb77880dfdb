WITH
-- include file_lines,
marked AS (
    SELECT *, line <> header AS is_data,
           if(is_data AND len(fields) = len(names), fields, NULL) AS record,
           nullif(record[list_position(names, 'Close')], '') AS close
    FROM file_lines
),
files AS (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n')[1] AS header FROM daily_files)
SELECT file_id, files.header, files.header = 'Symbol,Close,Volume,Date' AS usual_header,
       count(*) FILTER (NOT is_data) AS repeated_headers,
       count(*) FILTER (is_data) AS data_lines,
       data_lines - count(DISTINCT line) FILTER (is_data) AS repeated_lines,
       count(*) FILTER (record[list_position(names, 'Date')] <> folder_date::TEXT)
           AS off_date_lines,
       CASE WHEN count(close) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(close, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(close, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS close_type
FROM files LEFT JOIN marked USING (file_id)
GROUP BY file_id, files.header
