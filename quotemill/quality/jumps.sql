-- jumps: the sessions whose close moves by more than 15%, with the kind of that move.
far_moves AS (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close,
           abs(next_close - previous_close)::HUGEINT * 100 <= previous_close::HUGEINT * 15 AS undone
    FROM sessions
    QUALIFY abs(close - previous_close)::HUGEINT * 100 > previous_close::HUGEINT * 15
),
jumps AS (
    SELECT j.symbol, j.date, j.previous_close, j.close, j.next_close,
           j.close / j.previous_close AS ratio,
           CASE WHEN j.undone THEN 'spike'
                WHEN before.undone THEN 'rebound'
                ELSE 'level_shift' END AS kind
    FROM far_moves j
    LEFT JOIN far_moves before ON before.symbol = j.symbol AND before.session_no = j.session_no - 1
)
