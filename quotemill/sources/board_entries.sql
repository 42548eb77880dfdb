-- board_entries: the elements of readable responses. board_quotes: the valid ones, typed.
readable AS (
    SELECT * FROM board_payloads
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
),
board_entries AS (
    SELECT payload_id, entry_no, date,
           CASE WHEN json_type(entry, '$.sym') = 'VARCHAR'
                THEN nullif(entry ->> '$.sym', '') END AS symbol,
           entry ->> '$.lastPrice' AS price, entry ->> '$.lot' AS lot
    FROM (
        SELECT payload_id, fetched_at::DATE AS date,
               unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM (SELECT *, json_extract(body, '$[*]') AS entries FROM readable)
    )
),
board_quotes AS (
    SELECT payload_id, entry_no, symbol, date, price,
           try_cast(trunc(try_cast(price AS DOUBLE) * 1000) AS BIGINT) AS close,
           try_cast(lot AS BIGINT) AS volume,
           if(isodow(date) > 5, 'Yes', 'No') AS dayoff
    FROM board_entries
    WHERE symbol IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
      AND regexp_full_match(price, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(lot, '[0-9]+')
)
