-- include sessions,
-- correlations: every two current members of a common list with enough common dates.
members AS (SELECT DISTINCT list_id, symbol FROM watchlists WHERE removed_on IS NULL),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_lists
    FROM members a JOIN members b ON a.list_id = b.list_id AND a.symbol < b.symbol
    GROUP BY ALL
),
correlations AS (
    SELECT symbol_a, symbol_b, shared_lists, count(*) AS common_dates,
           CASE WHEN min(a.daily_return) < max(a.daily_return)
                 AND min(b.daily_return) < max(b.daily_return)
                THEN corr(a.daily_return, b.daily_return) END AS correlation
    FROM pairs
    JOIN sessions a ON a.symbol = symbol_a AND a.session_no > 1
    JOIN sessions b ON b.symbol = symbol_b AND b.session_no > 1 AND b.date = a.date
    GROUP BY ALL
    HAVING count(*) >= 60
)
