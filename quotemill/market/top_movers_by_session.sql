WITH
-- include sessions
SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, symbol))::INT
           AS place,
       symbol, close, daily_return * 100 AS price_change
FROM sessions
WHERE daily_return <> 0
QUALIFY place <= 10
