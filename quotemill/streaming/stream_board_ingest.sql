WITH
-- include board_entries
SELECT symbol, date, last(close ORDER BY volume, close) AS close, max(volume) AS volume, dayoff,
       count(*) AS sightings
FROM board_quotes
GROUP BY ALL
