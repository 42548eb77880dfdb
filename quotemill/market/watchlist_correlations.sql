WITH
-- include member_correlations
SELECT * FROM correlations
