WITH
-- include settled_history
SELECT settled.*, copies, conflicting
FROM settled JOIN (
    SELECT symbol, date, count(*) AS copies,
           count(DISTINCT (close, volume, dayoff)) > 1 AS conflicting
    FROM stored GROUP BY ALL
) USING (symbol, date)
