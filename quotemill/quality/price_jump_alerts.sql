WITH
-- include sessions,
-- include jumps
SELECT * FROM jumps
