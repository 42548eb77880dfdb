WITH
-- include daily_directions
SELECT * FROM directions
