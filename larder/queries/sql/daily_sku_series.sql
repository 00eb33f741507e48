SELECT *, isodow(ds)::INT - 1 AS weekday, month(ds)::INT AS month, week(ds)::INT AS week
FROM (
    SELECT order_date AS ds, pizza_name_id, sum(quantity) AS y
    FROM $clean_sales
    WHERE pizza_name_id IS NOT NULL
    GROUP BY ALL
)
