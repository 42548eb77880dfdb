-- file_lines: every non-empty line after a file's header. judged_lines: the same, with a verdict.
file_lines AS (
    SELECT *, string_split(header, ',') AS names, string_split(line, ',') AS fields
    FROM (
        SELECT file_id, folder_date, lines[1] AS header,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM daily_files)
    )
    WHERE line_no > 1 AND line <> ''
),
judged_lines AS (
    SELECT file_id, folder_date, line_no,
           fields[list_position(names, 'Symbol')] AS symbol,
           try_cast(regexp_extract(fields[list_position(names, 'Date')],
                                   '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS date,
           try_cast(regexp_extract(fields[list_position(names, 'Close')],
                                   '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS close,
           try_cast(regexp_extract(fields[list_position(names, 'Volume')],
                                   '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS volume,
           CASE WHEN line = header THEN 'header'
                WHEN len(fields) <> 4 OR list_sort(names) <> ['Close', 'Date', 'Symbol', 'Volume']
                    THEN 'malformed'
                WHEN symbol = '' OR date IS NULL OR close IS NULL OR volume IS NULL THEN 'invalid'
                ELSE 'ok' END AS status,
           if(isodow(folder_date) > 5, 'Yes', 'No') AS dayoff
    FROM file_lines
)
