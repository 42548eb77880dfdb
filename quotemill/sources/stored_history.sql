-- stored: the raw history under the standard column names.
stored AS (
    SELECT symbol, quote_date AS date, close_price AS close, volume, dayoff FROM quote_history
)
