WITH
-- include settled_history,
-- include fact_rows
SELECT * FROM facts
