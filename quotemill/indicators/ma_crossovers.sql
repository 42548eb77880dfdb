WITH
-- include settled_history,
fractions AS (
    SELECT symbol, date,
           [close, sum(close) OVER w10, sum(close) OVER w20, sum(close) OVER w50] AS totals,
           [1, count(close) OVER w10, count(close) OVER w20, count(close) OVER w50] AS terms
    FROM settled
    WHERE dayoff = 'No'
    WINDOW w10 AS (PARTITION BY symbol ORDER BY date ROWS 10 PRECEDING),
           w20 AS (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING),
           w50 AS (PARTITION BY symbol ORDER BY date ROWS 50 PRECEDING)
),
sides AS (
    SELECT symbol, date, ['close_ma10', 'ma10_ma20', 'ma20_ma50'][line] AS pair,
           totals[line] * terms[line + 1] >= totals[line + 1] * terms[line] AS is_above,
           totals[line] / terms[line] AS fast, totals[line + 1] / terms[line + 1] AS slow
    FROM (SELECT *, unnest([1, 2, 3]) AS line FROM fractions)
)
SELECT symbol, date, pair, if(is_above, 'up', 'down') AS crossing, fast, slow
FROM sides
WHERE is_above IS NOT NULL
QUALIFY is_above <> lag(is_above) OVER (PARTITION BY symbol, pair ORDER BY date)
