WITH
-- include board_entries
SELECT payload_id, entry_no::INT AS entry_no, symbol, close, volume, date FROM board_quotes
