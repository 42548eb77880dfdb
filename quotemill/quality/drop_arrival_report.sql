WITH
due AS (
    SELECT list_id, unnest(generate_series(
        min(folder_date), (SELECT max(folder_date) FROM daily_files), INTERVAL 1 DAY
    ))::DATE AS date
    FROM daily_files GROUP BY list_id
),
arrived AS (
    SELECT due.list_id, date, count(file_id) AS files,
           min(landed_at) FILTER (regexp_matches(csv_text, '\n[^\r\n]')) AS landed_at
    FROM due LEFT JOIN daily_files f ON f.list_id = due.list_id AND folder_date = date
    GROUP BY ALL
)
SELECT *, (landed_at::DATE - date)::INT AS days_late,
       CASE WHEN files = 0 THEN 'missing'
            WHEN landed_at IS NULL THEN 'empty'
            WHEN days_late > 0 THEN 'late'
            ELSE 'on_time' END AS status
FROM arrived
