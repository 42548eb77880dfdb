WITH
unsettled AS (
-- include enrich_with_repeats
),
sound AS (
-- include backfill_fact_table
),
compared AS (
    SELECT symbol, date, count(e.symbol) > 0 AS is_expected, count(s.symbol) AS copies,
           bool_or([s.close, s.volume] IS DISTINCT FROM [e.close, e.volume]) AS other_quote,
           bool_or([s.ma10, s.ma20, s.ma50] IS DISTINCT FROM [e.ma10, e.ma20, e.ma50])
               AS other_average,
           bool_or(s.price_change_in_day IS DISTINCT FROM e.price_change_in_day
                   OR s.price_change_in_week IS DISTINCT FROM e.price_change_in_week
                   OR s.price_change_in_month IS DISTINCT FROM e.price_change_in_month
                   OR s.price_change_in_6month IS DISTINCT FROM e.price_change_in_6month
                   OR s.price_change_in_year IS DISTINCT FROM e.price_change_in_year)
               AS other_change
    FROM unsettled s FULL JOIN sound e USING (symbol, date)
    GROUP BY 1, 2
)
SELECT date, count(*) FILTER (is_expected) AS expected, count(*) FILTER (copies = 0) AS missing,
       sum(greatest(copies - is_expected::INT, 0))::BIGINT AS surplus,
       count(*) FILTER (is_expected AND copies > 0 AND other_quote) AS wrong_quotes,
       count(*) FILTER (is_expected AND copies > 0 AND other_average) AS wrong_averages,
       count(*) FILTER (is_expected AND copies > 0 AND other_change) AS wrong_changes
FROM compared
GROUP BY date
HAVING missing + surplus + wrong_quotes + wrong_averages + wrong_changes > 0
