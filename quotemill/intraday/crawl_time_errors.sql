WITH
-- include usable_ticks,
days AS (
    SELECT symbol, date, last(price ORDER BY quoted_at, tick_id) AS final_price
    FROM ticks GROUP BY ALL
),
crawls AS (
    SELECT *, unnest(generate_series(
        date + TIME '09:30:00', date + TIME '15:00:00', INTERVAL 30 MINUTES
    )) AS crawled_at
    FROM days
),
seen AS (
    SELECT symbol, crawled_at, final_price, last(price ORDER BY quoted_at, tick_id) AS price
    FROM crawls JOIN ticks USING (symbol, date)
    WHERE quoted_at <= crawled_at
    GROUP BY ALL
)
SELECT strftime(crawled_at, '%H:%M') AS crawl_time, count(*) AS quotes,
       count(*) FILTER (price = final_price) AS already_final,
       avg(abs(price - final_price) / nullif(final_price, 0) * 100) AS mean_error
FROM seen
GROUP BY ALL
