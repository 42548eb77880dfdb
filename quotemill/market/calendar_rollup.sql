WITH
-- include sessions,
by_period AS (
    SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM sessions
)
SELECT period, weekday, count(*) AS sessions, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (daily_return > 0) AS up_sessions,
       sum(if(volume > 0, volume, 0))::BIGINT AS total_volume, avg(daily_return) AS mean_return
FROM (SELECT *, unnest([lower(dayname(date)), 'all']) AS weekday FROM by_period)
GROUP BY ALL
