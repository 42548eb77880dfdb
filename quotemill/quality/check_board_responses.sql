WITH
-- include board_entries,
asked AS (
    SELECT DISTINCT payload_id, symbol, 1 AS was_asked
    FROM board_payloads JOIN watchlists USING (list_id)
    WHERE added_on <= fetched_at::DATE AND (removed_on IS NULL OR fetched_at::DATE < removed_on)
),
given AS (
    SELECT DISTINCT payload_id, symbol, 1 AS was_given FROM board_entries WHERE symbol IS NOT NULL
),
counted AS (
    SELECT payload_id, http_status, count(was_asked) AS requested, count(was_given) AS returned,
           count(was_asked) FILTER (was_given IS NULL) AS missing,
           count(was_given) FILTER (was_asked IS NULL) AS unexpected
    FROM board_payloads
    LEFT JOIN (FROM asked FULL JOIN given USING (payload_id, symbol)) USING (payload_id)
    GROUP BY ALL
)
SELECT payload_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN payload_id NOT IN (SELECT payload_id FROM readable) THEN 'unreadable'
            WHEN missing > 0 THEN 'incomplete'
            ELSE 'complete' END AS outcome,
       requested, returned, missing, unexpected
FROM counted
