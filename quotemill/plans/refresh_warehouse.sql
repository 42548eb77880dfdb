WITH
runs AS (
    SELECT run::INT AS run, if(run = 0, NULL, latest - to_days(15 * (3 - run)::INT)) AS cutoff
    FROM range(4) numbers(run), (
        SELECT max(arrived_at) AS latest
        FROM (SELECT arrived_at FROM late_quotes UNION ALL SELECT landed_at FROM daily_files)
    )
),
-- include file_lines,
settled AS (
    FROM (
        SELECT run, symbol, date, close, volume, dayoff
        FROM judged_lines JOIN daily_files USING (file_id) JOIN runs ON landed_at <= cutoff
        WHERE status = 'ok'
        UNION ALL
        SELECT run, quote_history.* FROM quote_history, runs
    )
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run, symbol, date
        ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, dayoff
    ) = 1
),
winners AS (
    SELECT run, symbol, quote_date AS date, close_price AS close, volume
    FROM late_quotes JOIN runs ON arrived_at <= cutoff
    WHERE symbol IS NOT NULL AND quote_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY run, symbol, quote_date ORDER BY arrived_at DESC, quote_id DESC
    ) = 1
),
corrected AS (
    SELECT run, symbol, date, coalesce(w.close, s.close) AS close,
           if(w.close IS NULL, s.volume, w.volume) AS volume
    FROM settled s FULL JOIN winners w USING (run, symbol, date)
    WHERE coalesce(dayoff = 'No', isodow(date) <= 5)
),
facts AS (
    SELECT *, round(avg(close::HUGEINT * 100) OVER (in_order ROWS 10 PRECEDING)) / 100 AS ma10,
           round(avg(close::HUGEINT * 100) OVER (in_order ROWS 20 PRECEDING)) / 100 AS ma20,
           round(avg(close::HUGEINT * 100) OVER (in_order ROWS 50 PRECEDING)) / 100 AS ma50
    FROM corrected WINDOW in_order AS (PARTITION BY run, symbol ORDER BY date)
)
FROM facts WHERE run > 0
EXCEPT
SELECT * REPLACE (run + 1 AS run) FROM facts
