-- settled: one row of "stored" per symbol and date.
settled AS (
    SELECT * FROM stored
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, dayoff
    ) = 1
)
