WITH
-- include settled_history,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS row_no FROM settled
),
wanted AS (
    SELECT symbol, date, row_no, unnest(['day', 'week', 'month', '6month', 'year']) AS horizon,
           unnest([1, 7, 31, 183, 365]) AS back
    FROM numbered WHERE dayoff = 'No'
),
drifts AS (
    SELECT wanted.date, horizon, wanted.date - base.date - back AS extra_days
    FROM wanted JOIN numbered base
        ON base.symbol = wanted.symbol AND base.row_no = wanted.row_no - back
)
SELECT date, horizon, count(*) AS compared, count(*) FILTER (extra_days > 0) AS shifted,
       avg(extra_days) AS mean_extra_days, max(extra_days)::INT AS max_extra_days
FROM drifts
GROUP BY ALL
