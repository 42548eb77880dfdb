WITH
-- include settled_history,
-- include fact_rows,
listed AS (
    SELECT DISTINCT list_id, facts.* FROM facts JOIN watchlists USING (symbol)
    WHERE date = (SELECT max(date) FROM facts)
      AND added_on <= date AND (removed_on IS NULL OR date < removed_on)
),
latest AS (
    SELECT list_id, unnest(['day', 'week', 'month', 'year']) AS horizon, symbol, date,
           unnest([price_change_in_day, price_change_in_week,
                   price_change_in_month, price_change_in_year]) AS price_change
    FROM listed
)
SELECT *, (row_number() OVER in_order - 1)::INT AS position,
       if(price_change < 0, 'red', 'green') AS color
FROM latest
WINDOW in_order AS (PARTITION BY list_id, horizon ORDER BY price_change NULLS LAST, symbol)
