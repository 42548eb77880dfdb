WITH
-- include sessions
SELECT date,
       count(*) FILTER (close > previous_close) AS advances,
       count(*) FILTER (close < previous_close) AS declines,
       count(*) FILTER (close = previous_close) AS unchanged,
       sum(if(close > previous_close AND volume > 0, volume, 0))::BIGINT AS up_volume,
       sum(if(close < previous_close AND volume > 0, volume, 0))::BIGINT AS down_volume,
       (sum(advances - declines) OVER (ORDER BY date))::BIGINT AS ad_line
FROM sessions
GROUP BY date
