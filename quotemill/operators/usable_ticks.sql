-- ticks: each usable tick once, with its date and scaled price.
ticks AS (
    SELECT DISTINCT tick_id, sym AS symbol, last_price, lot, quoted_at, received_at,
           quoted_at::DATE AS date, trunc(last_price * 1000)::BIGINT AS price
    FROM board_ticks
    WHERE sym IS NOT NULL AND quoted_at IS NOT NULL AND last_price > 0 AND last_price < 1e9
)
