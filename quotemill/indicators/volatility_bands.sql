WITH
-- include sessions
SELECT symbol, date, close, avg(close) OVER recent AS ma20,
       stddev_pop(close) OVER recent AS deviation,
       ma20 - 2 * deviation AS lower_band, ma20 + 2 * deviation AS upper_band
FROM sessions
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING)
QUALIFY session_no > 20
