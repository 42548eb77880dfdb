WITH
-- include settled_history,
quotes AS (SELECT * FROM settled WHERE close > 0),
days AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM quotes GROUP BY symbol
)
SELECT days.symbol, day AS date, close, volume, if(quotes.date < day, 'Yes', dayoff) AS dayoff,
       quotes.date AS source_date, quotes.date < day AS filled
FROM days ASOF JOIN quotes ON days.symbol = quotes.symbol AND day >= quotes.date
