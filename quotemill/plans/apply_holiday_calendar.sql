WITH
-- include settled_history,
-- include fact_rows,
retagged AS (
    SELECT * REPLACE (
        if(isodow(date) > 5 OR date IN (SELECT holiday_date FROM exchange_holidays), 'Yes', 'No')
            AS dayoff
    )
    FROM settled
),
restated AS (
    WITH settled AS (FROM retagged),
    -- include fact_rows
    FROM facts
)
SELECT symbol, date,
       CASE WHEN a.date IS NULL THEN 'deleted' WHEN b.date IS NULL THEN 'inserted'
            ELSE 'restated' END AS action,
       coalesce(a.close, b.close) AS close, a.ma10, a.ma20, a.ma50
FROM facts b FULL JOIN restated a USING (symbol, date)
WHERE action <> 'restated' OR [a.ma10, a.ma20, a.ma50] IS DISTINCT FROM [b.ma10, b.ma20, b.ma50]
