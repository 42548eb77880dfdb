-- include settled_history,
-- corrected: "settled" with the newest valid late quote of each symbol and date applied.
late AS (
    SELECT DISTINCT symbol, quote_date AS date, close_price AS close, volume, arrived_at, quote_id
    FROM late_quotes
    WHERE symbol IS NOT NULL AND quote_date IS NOT NULL AND close_price > 0
),
winners AS (
    SELECT * FROM late
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY arrived_at DESC, quote_id DESC
    ) = 1
),
corrected AS (
    SELECT symbol, date, w.close, w.volume,
           coalesce(s.dayoff, if(isodow(date) > 5, 'Yes', 'No')) AS dayoff, quote_id,
           CASE WHEN s.dayoff IS NULL THEN 'inserted'
                WHEN w.close IS DISTINCT FROM s.close OR w.volume IS DISTINCT FROM s.volume
                    THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM winners w LEFT JOIN settled s USING (symbol, date)
    UNION ALL
    SELECT *, NULL, 'unchanged' FROM settled ANTI JOIN winners USING (symbol, date)
)
