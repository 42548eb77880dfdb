WITH RECURSIVE
-- include member_correlations,
links AS (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM correlations WHERE correlation >= 0.7
),
reached AS (
    SELECT symbol, symbol AS one FROM members
    UNION
    SELECT symbol, other FROM reached JOIN links USING (one)
)
SELECT symbol, min(one) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.one = symbol) AS links
FROM reached
GROUP BY symbol
