WITH
-- include usable_ticks
SELECT DISTINCT ON (symbol) symbol, tick_id, quoted_at, last_price, lot
FROM ticks
ORDER BY quoted_at DESC, tick_id DESC
