WITH
-- include usable_ticks,
marked AS (
    SELECT *, quoted_at - lag(quoted_at) OVER (PARTITION BY symbol ORDER BY quoted_at)
              > INTERVAL 15 MINUTES AS after_pause
    FROM ticks
)
SELECT symbol, min(quoted_at) AS started_at, max(quoted_at) AS ended_at, count(*) AS ticks
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY quoted_at) AS spell
    FROM marked
)
GROUP BY symbol, spell
