WITH
-- include settled_history,
misspelt AS (
    SELECT symbol AS spelling, date, close, volume,
           translate(regexp_replace(symbol, '[\s\v\pZ]', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS meant
    FROM settled WHERE meant <> symbol
),
compared AS (
    SELECT spelling, meant, m.date, p.symbol IS NOT NULL AS is_stored,
           m.close IS NOT DISTINCT FROM p.close AND m.volume IS NOT DISTINCT FROM p.volume AS same
    FROM misspelt m LEFT JOIN settled p ON p.symbol = m.meant AND p.date = m.date
)
SELECT spelling, meant AS symbol, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (NOT is_stored) AS fills,
       count(*) FILTER (is_stored AND same) AS agrees,
       count(*) FILTER (is_stored AND NOT same) AS conflicts
FROM compared
GROUP BY ALL
