WITH
-- include stored_history,
settled AS (SELECT * FROM stored WHERE symbol IS NOT NULL AND date IS NOT NULL),
-- include fact_rows
SELECT * FROM facts
