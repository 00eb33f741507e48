-- The seven weekdays, counted from a Monday.
SELECT i::INT AS weekday, dayname(DATE '2024-01-01' + i::INT) AS dow FROM range(7) AS days (i)
