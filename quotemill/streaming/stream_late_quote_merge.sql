WITH
-- include corrected_quotes
SELECT symbol, date, close, volume, dayoff, quote_id FROM corrected WHERE quote_id IS NOT NULL
