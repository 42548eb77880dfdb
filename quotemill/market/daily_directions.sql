-- include moving_averages,
-- directions: breadth and its label per date and length.
directions AS (
    SELECT date, ma_length,
           count(*) FILTER (close >= ma) AS above, count(*) FILTER (close < ma) AS below,
           above / count(*) AS share_above,
           CASE WHEN share_above >= 0.75 THEN 'uptrend'
                WHEN share_above <= 0.25 THEN 'downtrend'
                ELSE 'sideways' END AS direction
    FROM standings WHERE close IS NOT NULL
    GROUP BY date, ma_length
)
