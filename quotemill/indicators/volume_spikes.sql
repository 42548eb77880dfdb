WITH
-- include sessions
SELECT symbol, date, volume, median(volume::DOUBLE) OVER earlier AS usual_volume,
       volume / usual_volume AS ratio,
       ['down', 'flat', 'up'][sign(close - last_value(close) OVER earlier) + 2] AS price_move
FROM sessions
WHERE volume > 0
WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND volume >= 3 * usual_volume
