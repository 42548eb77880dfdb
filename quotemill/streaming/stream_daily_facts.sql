WITH
-- include facts_with_all_drops
SELECT * FROM facts WHERE date > ALL (SELECT quote_date FROM quote_history WHERE quote_date NOTNULL)
