WITH
-- include with_day_before
SELECT symbol, date, 'weekend_tagged_trading' AS problem, close, previous_close
FROM paired WHERE dayoff = 'No' AND isodow(date) > 5
UNION ALL
SELECT symbol, date, 'weekday_tagged_off', close, previous_close
FROM paired WHERE dayoff = 'Yes' AND isodow(date) <= 5
UNION ALL
SELECT symbol, date, 'moved_on_day_off', close, previous_close
FROM paired WHERE dayoff = 'Yes' AND close <> previous_close
