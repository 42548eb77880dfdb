WITH
-- include daily_directions,
marked AS (
    SELECT *, row_number() OVER (PARTITION BY ma_length ORDER BY date)
              - row_number() OVER (PARTITION BY ma_length, direction ORDER BY date) AS spell
    FROM directions
)
SELECT ma_length, min(date) AS start_date, max(date) AS end_date, direction, count(*) AS sessions,
       lead(direction) OVER (PARTITION BY ma_length ORDER BY min(date)) AS next_direction
FROM marked
GROUP BY ma_length, direction, spell
