WITH
-- include corrected_quotes,
-- include fact_rows,
restated AS (
    WITH settled AS (FROM corrected),
    -- include fact_rows
    FROM facts
)
SELECT changed.*, facts.symbol IS NULL AS is_new
FROM (FROM restated EXCEPT FROM facts) changed
LEFT JOIN facts ON changed.symbol = facts.symbol AND changed.date = facts.date
