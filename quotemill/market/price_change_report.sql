WITH
-- include settled_history,
-- include fact_rows,
latest AS (
    SELECT unnest(['day', 'week', 'month', 'year']) AS horizon, symbol, date,
           unnest([price_change_in_day, price_change_in_week,
                   price_change_in_month, price_change_in_year]) AS price_change
    FROM facts WHERE date = (SELECT max(date) FROM facts)
)
SELECT *,
       (row_number() OVER (PARTITION BY horizon ORDER BY price_change NULLS LAST, symbol) - 1)::INT
           AS position,
       if(price_change < 0, 'red', 'green') AS color
FROM latest
