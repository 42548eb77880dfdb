WITH
-- include daily_directions,
traded AS (
    SELECT symbol, date FROM settled WHERE dayoff = 'No'
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY date)
    QUALIFY volume > 0 AND (close IS DISTINCT FROM lag(close) OVER by_symbol
                            OR volume IS DISTINCT FROM lag(volume) OVER by_symbol)
),
traded_sides AS (
    SELECT date, ma_length,
           count(*) FILTER (close >= ma) AS ups, count(*) FILTER (close < ma) AS downs
    FROM standings SEMI JOIN traded USING (symbol, date)
    WHERE close IS NOT NULL
    GROUP BY ALL
)
SELECT date, ma_length, above, below, direction,
       coalesce(ups, 0) AS traded_above, coalesce(downs, 0) AS traded_below,
       CASE WHEN ups >= 3 * downs THEN 'uptrend'
            WHEN downs >= 3 * ups THEN 'downtrend'
            WHEN ups IS NOT NULL THEN 'sideways' END AS traded_direction
FROM directions LEFT JOIN traded_sides USING (date, ma_length)
