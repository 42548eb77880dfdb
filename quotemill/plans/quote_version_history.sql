WITH
-- include corrected_quotes,
versions AS (
    SELECT * FROM (
        FROM late
        UNION ALL
        SELECT symbol, date, close, volume, NULL, NULL
        FROM settled SEMI JOIN late USING (symbol, date)
    )
    WINDOW in_order AS (PARTITION BY symbol, date ORDER BY arrived_at NULLS FIRST, quote_id)
    QUALIFY [close, volume] IS DISTINCT FROM lag([close, volume]) OVER in_order
)
SELECT symbol, date, (row_number() OVER in_order)::INT AS version, close, volume,
       arrived_at AS valid_from, lead(arrived_at) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY symbol, date ORDER BY arrived_at NULLS FIRST, quote_id)
