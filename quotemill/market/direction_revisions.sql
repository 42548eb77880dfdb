WITH
-- include corrected_quotes,
versions AS (
    SELECT 'before' AS version, symbol, date, close FROM settled WHERE dayoff = 'No'
    UNION ALL
    SELECT 'after', symbol, date, close FROM corrected WHERE dayoff = 'No'
),
standings AS (
    SELECT version, date, close, unnest([10, 20, 50]) AS ma_length, unnest(averages) AS ma
    FROM (
        SELECT *, [
            avg(close) OVER (in_order ROWS 10 PRECEDING),
            avg(close) OVER (in_order ROWS 20 PRECEDING),
            avg(close) OVER (in_order ROWS 50 PRECEDING)
        ] AS averages
        FROM versions
        WINDOW in_order AS (PARTITION BY version, symbol ORDER BY date)
    )
),
directions AS (
    SELECT version, date, ma_length,
           count(*) FILTER (close >= ma) AS above, count(*) FILTER (close < ma) AS below,
           CASE WHEN above >= 3 * below THEN 'uptrend'
                WHEN below >= 3 * above THEN 'downtrend'
                ELSE 'sideways' END AS direction
    FROM standings WHERE close IS NOT NULL
    GROUP BY version, date, ma_length
)
SELECT date, ma_length,
       b.above AS above_before, b.below AS below_before, b.direction AS direction_before,
       a.above AS above_after, a.below AS below_after, a.direction AS direction_after,
       b.direction IS DISTINCT FROM a.direction AS flipped
FROM (FROM directions WHERE version = 'before') b
FULL JOIN (FROM directions WHERE version = 'after') a USING (date, ma_length)
WHERE b.above IS DISTINCT FROM a.above OR b.below IS DISTINCT FROM a.below
