WITH
-- include with_day_before
SELECT date, count(*) AS compared,
       count(*) FILTER (close = previous_close AND volume = previous_volume) AS repeats,
       repeats / compared AS repeat_share
FROM paired
WHERE isodow(date) <= 5 AND list_count([close, volume, previous_close, previous_volume]) = 4
GROUP BY date
HAVING repeats * 10 >= compared * 9
