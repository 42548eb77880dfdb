WITH
-- include moving_averages,
latest AS (
    SELECT *, (
        SELECT max(date) FROM standings s
        WHERE s.symbol = t.symbol AND s.ma_length = t.ma_length
          AND (s.close >= s.ma) IS DISTINCT FROM (t.close >= t.ma)
    ) AS broken_on
    FROM standings t
    WHERE close IS NOT NULL AND date = (SELECT max(date) FROM standings)
)
SELECT symbol, ma_length, latest.date, latest.close, latest.ma,
       if(latest.close >= latest.ma, 'above', 'below') AS side,
       count(*) AS streak, min(standings.date) AS since
FROM latest JOIN standings USING (symbol, ma_length)
WHERE broken_on IS NULL OR standings.date > broken_on
GROUP BY ALL
