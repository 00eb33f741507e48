WITH cells AS (
    SELECT isodow(sale_day)::INT - 1 AS weekday, hour(sale_time)::INT AS hour, sum(typed_quantity) AS sold
    FROM $assessed_sales
    WHERE is_kept AND sale_time IS NOT NULL
    GROUP BY ALL
)
SELECT weekday, dow, hour, CASE WHEN count(sold) OVER (PARTITION BY weekday) > 0 THEN coalesce(sold, 0) END AS units
FROM (SELECT *, unnest(range(24))::INT AS hour FROM $weekdays) LEFT JOIN cells USING (weekday, hour)
