WITH
-- include session_actions
SELECT symbol, year(date)::INT AS year, count(*) AS sessions, count(payout) AS payouts,
       product(close / previous_close) AS quoted_growth,
       product(holding / previous_close) AS price_growth,
       product((holding + coalesce(payout, 0)) / previous_close) AS total_growth
FROM (SELECT *, close * coalesce(new_shares / old_shares, 1) AS holding FROM steps)
GROUP BY ALL
