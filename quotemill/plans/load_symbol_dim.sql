WITH
-- include sessions,
traded AS (
    SELECT symbol, min(date) AS first_session, max(date) AS last_session, count(*) AS sessions,
           last(close ORDER BY date) AS last_close
    FROM sessions GROUP BY symbol
),
known AS (SELECT symbol FROM settled UNION SELECT symbol FROM watchlists)
SELECT symbol, first_session, last_session, coalesce(sessions, 0) AS sessions, last_close,
       (SELECT count(DISTINCT list_id) FROM watchlists w
        WHERE w.symbol = known.symbol AND removed_on IS NULL) AS lists,
       CASE WHEN last_session IS NULL THEN 'never_traded'
            WHEN (SELECT max(date) FROM sessions) - last_session <= 14 THEN 'active'
            ELSE 'inactive' END AS status
FROM known LEFT JOIN traded USING (symbol)
