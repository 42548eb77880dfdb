WITH
-- include board_entries,
scaled AS (
    SELECT symbol, date, close AS stored_close,
           trunc(regexp_extract(price, '[0-9]+(\.[0-9]{1,18})?')::DECIMAL(34, 18)
                 * 1000::DECIMAL(4, 0))::BIGINT AS exact_close
    FROM board_quotes
)
SELECT exact_close, stored_close, count(*) AS quotes, count(DISTINCT symbol) AS symbols,
       min(date) AS first_date, max(date) AS last_date
FROM scaled WHERE exact_close <> stored_close
GROUP BY exact_close, stored_close
