WITH
-- include sessions,
listed AS (
    SELECT DISTINCT list_id, sessions.* FROM sessions JOIN watchlists USING (symbol)
    WHERE session_no > 1 AND added_on <= date AND (removed_on IS NULL OR date < removed_on)
)
SELECT list_id, date, count(*) AS members, 1 + avg(daily_return) AS growth,
       100 * product(growth) OVER (PARTITION BY list_id ORDER BY date) AS index_level
FROM listed
GROUP BY list_id, date
