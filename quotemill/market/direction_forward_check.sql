WITH
-- include daily_directions,
followed AS (
    SELECT date, close, horizon,
           lead(close, horizon) OVER (PARTITION BY symbol, horizon ORDER BY date) AS later
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM averaged)
)
SELECT ma_length, direction, horizon, count(*) AS observations,
       avg((later > close)::INT) AS share_up, avg((later < close)::INT) AS share_down,
       avg(later / close) AS mean_growth
FROM followed JOIN directions USING (date)
WHERE close > 0 AND later > 0
GROUP BY ALL
