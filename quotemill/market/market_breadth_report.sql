WITH
-- include moving_averages
SELECT date, ma_length, MAP {10: 'short', 20: 'medium', 50: 'long'}[ma_length] AS term,
       lesser, greater
FROM (SELECT date, ma_length, -count(*) AS lesser FROM standings WHERE close < ma GROUP BY ALL)
LEFT JOIN (
    SELECT date, ma_length, count(*) AS greater FROM standings WHERE close >= ma GROUP BY ALL
) USING (date, ma_length)
WHERE date IN (SELECT DISTINCT date FROM averaged ORDER BY date DESC LIMIT 10)
