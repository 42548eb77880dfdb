-- include stored_history,
-- include settled_quotes
