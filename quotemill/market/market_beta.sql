WITH
-- include sessions,
paired AS (
    SELECT symbol, daily_return AS own, median(daily_return) OVER (PARTITION BY date) AS market
    FROM sessions WHERE session_no > 1
)
SELECT symbol, count(*) AS observations,
       if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(own, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM paired
GROUP BY symbol
HAVING count(*) >= 30
