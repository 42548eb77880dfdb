-- include sessions,
-- steps: every session but a symbol's first, with the splits and dividends that fall to it.
notices AS (
    SELECT *, old_shares > 0 AND new_shares > 0 AS is_split FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY notice_id DESC) = 1
),
actions AS (
    SELECT s.symbol, s.date, product(new_shares) FILTER (is_split) AS new_shares,
           product(old_shares) FILTER (is_split) AS old_shares,
           sum(dividend) FILTER (dividend > 0) AS payout
    FROM notices n ASOF JOIN sessions s ON n.symbol = s.symbol AND n.ex_date <= s.date
    GROUP BY ALL
),
steps AS (
    FROM sessions LEFT JOIN actions USING (symbol, date) WHERE previous_close IS NOT NULL
)
