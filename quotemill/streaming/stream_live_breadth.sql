WITH
-- include moving_averages,
-- include usable_ticks,
prices AS (
    SELECT symbol, date, last(price ORDER BY quoted_at, tick_id) AS price,
           unnest([10, 20, 50]) AS ma_length
    FROM ticks GROUP BY symbol, date
)
SELECT p.date, p.ma_length, count(*) FILTER (price >= ma) AS above,
       count(*) FILTER (price < ma) AS below,
       CASE WHEN above / count(ma) >= 0.75 THEN 'uptrend'
            WHEN above / count(ma) <= 0.25 THEN 'downtrend'
            ELSE 'sideways' END AS direction
FROM prices p
ASOF JOIN standings s ON p.symbol = s.symbol AND p.ma_length = s.ma_length AND p.date > s.date
GROUP BY p.date, p.ma_length
HAVING count(ma) > 0
