WITH
-- include sessions,
gaps AS (
    SELECT symbol, date, close,
           ln(close / lag(close, 2) OVER by_symbol) AS second_last,
           ln(close / lag(close) OVER by_symbol) AS prior,
           ln(close / lead(close) OVER by_symbol) AS coming,
           ln(close / lead(close, 2) OVER by_symbol) AS second_next
    FROM sessions WINDOW by_symbol AS (PARTITION BY symbol ORDER BY date)
),
marked AS (
    SELECT symbol, date, close,
           (prior * coming > 0 AND least(abs(prior), abs(coming)) > ln(1.15)) IS TRUE
           AND (least(abs(second_last), abs(second_next)) <= ln(1.15)
                AND abs(prior - coming) > ln(1.15)) IS NOT TRUE AS is_misprint
    FROM gaps
),
steps AS (
    SELECT symbol, date, lag(date) OVER by_symbol AS previous_date,
           lag(close) OVER by_symbol / close AS ratio,
           lag(close, 2) OVER by_symbol + lead(close) OVER by_symbol IS NOT NULL AS has_neighbours
    FROM marked WHERE NOT is_misprint WINDOW by_symbol AS (PARTITION BY symbol ORDER BY date)
),
market AS (
    SELECT date, sum(if(count(ratio) >= 3, ln(median(ratio)), 0)) OVER (ORDER BY date) AS level
    FROM steps GROUP BY date
),
notices AS (
    FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY notice_id DESC) = 1
),
announced AS (
    SELECT s.symbol, s.date, product(new_shares / old_shares) AS announced_ratio
    FROM notices n ASOF JOIN steps s ON n.symbol = s.symbol AND n.ex_date <= s.date
    WHERE new_shares > 0 AND old_shares > 0 GROUP BY ALL
),
events AS (
    SELECT symbol, s.date, ratio / exp(now.level - before.level) AS own,
           len([d FOR d IN generate_series(previous_date + 1, s.date, INTERVAL 1 DAY)
                IF isodow(d) <= 5]) AS days,
           abs(ln(own)) > ln(1.15) * sqrt(greatest(days, 1)) AS is_jump,
           has_neighbours, announced_ratio
    FROM steps s LEFT JOIN announced USING (symbol, date)
    JOIN market now ON now.date = s.date JOIN market before ON before.date = previous_date
),
splits AS (
    SELECT symbol, date, is_jump, 1 / [
        r FOR r IN [announced_ratio] || if(
            is_jump AND has_neighbours,
            [1.5, 2, 3, 4, 5, 10, 2 / 3, 1 / 2, 1 / 3, 0.25, 0.2, 0.1], [])
        IF abs(own / r - 1) <= 0.1
    ][1] AS split_ratio
    FROM events
)
SELECT symbol, date, close,
       CASE WHEN is_misprint THEN 'misprint' WHEN split_ratio IS NOT NULL THEN 'split'
            WHEN is_jump THEN 'jump' END AS event,
       split_ratio,
       coalesce(product(split_ratio) OVER (
           PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ), 1) AS factor,
       if(is_misprint, NULL, close * factor) AS adjusted_close
FROM marked LEFT JOIN splits USING (symbol, date)
