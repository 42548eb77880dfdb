WITH
-- include sessions,
-- include usable_ticks,
compared AS (
    SELECT ticks.*, close AS base,
           CASE WHEN price * 100 >= close::HUGEINT * 105 THEN 'up'
                WHEN price * 100 <= close::HUGEINT * 95 THEN 'down' END AS side
    FROM ticks ASOF JOIN sessions ON ticks.symbol = sessions.symbol AND ticks.date > sessions.date
)
SELECT symbol, date, side, base, min(quoted_at) AS first_at,
       first(price ORDER BY quoted_at, tick_id) AS price, count(*) AS breaches
FROM compared
WHERE side IS NOT NULL
GROUP BY ALL
