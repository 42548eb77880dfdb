-- include settled_history,
-- averaged: trading rows with unrounded averages. standings: the same, one row per length.
averaged AS (
    SELECT symbol, date, close,
           avg(close) OVER (by_symbol ROWS 10 PRECEDING) AS ma10,
           avg(close) OVER (by_symbol ROWS 20 PRECEDING) AS ma20,
           avg(close) OVER (by_symbol ROWS 50 PRECEDING) AS ma50
    FROM settled
    WHERE dayoff = 'No'
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY date)
),
standings AS (
    SELECT symbol, date, close, unnest([10, 20, 50]) AS ma_length, unnest([ma10, ma20, ma50]) AS ma
    FROM averaged
)
