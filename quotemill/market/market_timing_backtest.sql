WITH
-- include daily_directions,
growth AS (
    SELECT date, avg(close / previous) AS growth
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous FROM averaged)
    WHERE close > 0 AND previous > 0
    GROUP BY date
),
medium AS (SELECT * FROM directions WHERE ma_length = 20),
days AS (
    SELECT medium.date, medium.direction, coalesce(growth, 1) AS market_growth,
           coalesce(signal.direction = 'uptrend', false) AS invested
    FROM medium
    LEFT JOIN growth USING (date)
    ASOF LEFT JOIN (FROM medium WHERE direction <> 'sideways') signal ON medium.date > signal.date
)
SELECT *, product(market_growth) OVER (ORDER BY date) AS hold_equity,
       product(if(invested, market_growth, 1)) OVER (ORDER BY date) AS timed_equity
FROM days
