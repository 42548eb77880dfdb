WITH
-- include moving_averages,
listed AS (
    SELECT DISTINCT list_id, averaged.* FROM averaged JOIN watchlists USING (symbol)
    WHERE close IS NOT NULL AND added_on <= date AND (removed_on IS NULL OR date < removed_on)
)
SELECT list_id, date, count(*) AS quoted,
       count(*) FILTER (close >= ma10) AS above_ma10,
       count(*) FILTER (close >= ma20) AS above_ma20,
       count(*) FILTER (close >= ma50) AS above_ma50
FROM listed
GROUP BY ALL
