WITH
-- include usable_ticks,
weighted AS (
    SELECT *, greatest(lot::HUGEINT - greatest(max(lot) OVER earlier, 0), 0) AS weight
    FROM ticks
    WINDOW earlier AS (
        PARTITION BY symbol, date ORDER BY quoted_at, tick_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT symbol, date, first(price ORDER BY quoted_at, tick_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY quoted_at, tick_id) AS close, max(lot) AS volume,
       count(*) AS ticks, sum(price * weight) / nullif(sum(weight), 0) AS vwap
FROM weighted
GROUP BY ALL
