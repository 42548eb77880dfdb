-- include settled_history,
-- sessions: trading rows with a positive close, numbered and with their return.
sessions AS (
    SELECT symbol, date, close, volume, row_number() OVER by_symbol AS session_no,
           lag(close) OVER by_symbol AS previous_close, close / previous_close - 1 AS daily_return
    FROM settled
    WHERE dayoff = 'No' AND close > 0
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY date)
)
