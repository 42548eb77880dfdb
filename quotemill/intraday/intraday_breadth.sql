WITH
-- include moving_averages,
-- include usable_ticks,
checkpoints AS (
    SELECT symbol, date, unnest(generate_series(
        date + TIME '09:30:00', date + TIME '15:00:00', INTERVAL 30 MINUTES
    )) AS checkpoint
    FROM (SELECT DISTINCT symbol, date FROM ticks)
),
prices AS (
    SELECT symbol, date, checkpoint, last(price ORDER BY quoted_at, tick_id) AS price
    FROM checkpoints JOIN ticks USING (symbol, date)
    WHERE quoted_at <= checkpoint
    GROUP BY ALL
)
SELECT checkpoint, count(*) FILTER (price >= ma20) AS above, count(*) FILTER (price < ma20) AS below
FROM prices ASOF JOIN averaged ON prices.symbol = averaged.symbol AND prices.date > averaged.date
GROUP BY checkpoint
HAVING count(ma20) > 0
