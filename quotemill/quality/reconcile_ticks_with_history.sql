WITH
-- include settled_history,
-- include usable_ticks,
closing AS (
    SELECT * FROM ticks WHERE date IN (SELECT date FROM settled)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY quoted_at DESC, tick_id DESC) = 1
),
covered AS (SELECT * FROM settled WHERE date IN (SELECT date FROM ticks))
SELECT symbol, date, quoted_at AS last_tick_at, price AS tick_close, close AS stored_close,
       (close::DOUBLE - price) / nullif(price, 0) * 100 AS difference,
       CASE WHEN tick_id IS NULL THEN 'history_only'
            WHEN dayoff IS NULL THEN 'ticks_only'
            WHEN price = close THEN 'match'
            ELSE 'differs' END AS verdict
FROM closing FULL JOIN covered USING (symbol, date)
