WITH
-- include corrected_quotes
SELECT symbol, date, close, volume, dayoff, outcome FROM corrected
