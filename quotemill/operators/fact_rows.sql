-- facts: the fact rows of "settled", in the form of two windows and a join.
averages AS (
    SELECT symbol, date, close, volume,
           round(avg(close::HUGEINT * 100) OVER (in_order ROWS 10 PRECEDING)) / 100 AS ma10,
           round(avg(close::HUGEINT * 100) OVER (in_order ROWS 20 PRECEDING)) / 100 AS ma20,
           round(avg(close::HUGEINT * 100) OVER (in_order ROWS 50 PRECEDING)) / 100 AS ma50
    FROM settled
    WHERE dayoff = 'No'
    WINDOW in_order AS (PARTITION BY symbol ORDER BY date, volume NULLS FIRST, close NULLS FIRST)
),
changes AS (
    SELECT symbol, date, [
        round(((close::DOUBLE - base) / nullif(base, 0) * 100)::FLOAT, 2) FOR base IN bases
    ] AS percent
    FROM (
        SELECT *, [
            first_value(close) OVER (in_order ROWS 1 PRECEDING),
            first_value(close) OVER (in_order ROWS 7 PRECEDING),
            first_value(close) OVER (in_order ROWS 31 PRECEDING),
            first_value(close) OVER (in_order ROWS 183 PRECEDING),
            first_value(close) OVER (in_order ROWS 365 PRECEDING)
        ] AS bases
        FROM settled
        WINDOW in_order AS (
            PARTITION BY symbol ORDER BY date, volume NULLS FIRST, close NULLS FIRST, dayoff
        )
    )
),
facts AS (
    SELECT averages.*,
           percent[1] AS price_change_in_day, percent[2] AS price_change_in_week,
           percent[3] AS price_change_in_month, percent[4] AS price_change_in_6month,
           percent[5] AS price_change_in_year
    FROM averages JOIN changes USING (symbol, date)
)
