WITH
-- include stored_history,
marked AS (
    SELECT *, count(*) OVER same_key AS copies,
           count(DISTINCT (close, volume, dayoff)) OVER same_key AS variants
    FROM stored
    WINDOW same_key AS (PARTITION BY symbol, date)
)
SELECT date, count(*) AS row_count,
       count(*) - count(symbol) AS null_symbols,
       count(*) - count(close) AS null_closes,
       count(*) - count(volume) AS null_volumes,
       count(*) FILTER (close <= 0) AS bad_closes,
       count(*) FILTER (volume < 0) AS bad_volumes,
       count(*) FILTER (NOT regexp_full_match(symbol, '[A-Z0-9]+')) AS odd_symbols,
       count(date) FILTER (dayoff <> if(isodow(date) > 5, 'Yes', 'No')) AS mistagged,
       count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) FILTER (copies > 1) AS repeated_symbols,
       count(DISTINCT symbol) FILTER (variants > 1) AS conflicting_symbols
FROM marked
GROUP BY date
