WITH
breadth AS (
-- include watchlist_breadth
),
shares AS (
    SELECT list_id, date, unnest([10, 20, 50]) AS ma_length,
           unnest([above_ma10, above_ma20, above_ma50]) / quoted AS share
    FROM breadth
),
directions AS (
    SELECT *, CASE WHEN share >= 0.75 THEN 'uptrend'
                   WHEN share <= 0.25 THEN 'downtrend'
                   ELSE 'sideways' END AS direction
    FROM shares
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY list_id, ma_length ORDER BY date)
              - row_number() OVER (PARTITION BY list_id, ma_length, direction ORDER BY date)
              AS spell
    FROM directions
)
SELECT list_id, ma_length, min(date) AS start_date, max(date) AS end_date, direction,
       count(*) AS sessions,
       lead(direction) OVER (PARTITION BY list_id, ma_length ORDER BY min(date)) AS next_direction
FROM marked
GROUP BY list_id, ma_length, direction, spell
