SELECT date, lower(dayname(date)) AS weekday,
       day(date)::INT AS day, month(date)::INT AS month, year(date)::INT AS year
FROM (
    SELECT quote_date AS date FROM quote_history WHERE dayoff = 'No' AND quote_date IS NOT NULL
    UNION
    SELECT folder_date FROM daily_files WHERE isodow(folder_date) <= 5
)
