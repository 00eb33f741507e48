SELECT weekday, dow, sum(quantity) AS units, weekday >= 4 AS is_peak
FROM $weekdays LEFT JOIN $clean_sales ON weekday = isodow(order_date) - 1
GROUP BY weekday, dow
