WITH
-- include sessions,
compared AS (
    SELECT date, count(*) OVER past_year >= 20 AS is_eligible,
           close > max(close) OVER past_year AS is_high, close < min(close) OVER past_year AS is_low
    FROM sessions
    WINDOW past_year AS (
        PARTITION BY symbol ORDER BY date
        RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT date, count(*) FILTER (is_eligible) AS eligible,
       count(*) FILTER (is_eligible AND is_high) AS new_highs,
       count(*) FILTER (is_eligible AND is_low) AS new_lows
FROM compared
GROUP BY date
