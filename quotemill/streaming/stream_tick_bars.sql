WITH
-- include usable_ticks
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, quoted_at) AS bar_start,
       first(last_price ORDER BY quoted_at, tick_id) AS open, max(last_price) AS high,
       min(last_price) AS low, last(last_price ORDER BY quoted_at, tick_id) AS close,
       count(*) AS ticks,
       count(*) FILTER (received_at > quoted_at + INTERVAL 60 SECONDS) AS late_ticks
FROM ticks
GROUP BY ALL
