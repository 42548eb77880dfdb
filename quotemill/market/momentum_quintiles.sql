WITH
-- include sessions,
months AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, arg_max(close, date) AS close
    FROM sessions GROUP BY ALL
),
ranked AS (
    SELECT m.month_start, m.close / earlier.close AS past, later.close / m.close AS future,
           5 * (row_number() OVER (PARTITION BY m.month_start ORDER BY past, m.symbol) - 1)
               // count(*) OVER (PARTITION BY m.month_start) + 1 AS quintile
    FROM months m
    JOIN months earlier
        ON earlier.symbol = m.symbol AND earlier.month_start = m.month_start - INTERVAL 6 MONTHS
    LEFT JOIN months later
        ON later.symbol = m.symbol AND later.month_start = m.month_start + INTERVAL 1 MONTH
)
SELECT month_start, quintile::INT AS quintile, count(*) AS symbols, avg(past) AS past_growth,
       count(future) AS followed, avg(future) AS next_growth
FROM ranked
GROUP BY ALL
