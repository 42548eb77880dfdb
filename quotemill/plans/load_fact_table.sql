WITH
-- include facts_with_all_drops
SELECT * FROM facts WHERE isodow(date) <= 5 AND date IN (SELECT folder_date FROM daily_files)
