WITH
-- include session_actions,
around AS (
    SELECT symbol, date, lag(close, 2) OVER by_symbol AS second_last,
           lead(close) OVER by_symbol AS next_close
    FROM sessions WINDOW by_symbol AS (PARTITION BY symbol ORDER BY date)
),
ratios AS (
    SELECT symbol, date, previous_close / close AS price_ratio,
           median(price_ratio) OVER (PARTITION BY date) AS market_ratio,
           new_shares / old_shares AS announced_ratio,
           [price_ratio, previous_close / next_close, second_last / close, second_last / next_close]
               AS across
    FROM steps JOIN around USING (symbol, date)
)
-- Rounding to twelve places makes ratios that lie exactly on a limit compare as such.
SELECT symbol, date, price_ratio, market_ratio, announced_ratio,
       CASE WHEN round(own / announced_ratio, 12) BETWEEN 0.9 AND 1.1 THEN 'confirmed'
            WHEN announced_ratio IS NOT NULL THEN 'contradicted'
            WHEN list_count(five) = 5 AND (list_min(five) > 1.15 OR list_max(five) < 0.85)
                THEN 'unannounced' END AS verdict
FROM (SELECT *, price_ratio / market_ratio AS own, across || [round(own, 12)] AS five FROM ratios)
WHERE verdict IS NOT NULL
