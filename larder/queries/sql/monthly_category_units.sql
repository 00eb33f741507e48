SELECT month(order_date)::INT AS month, pizza_category, sum(quantity) AS units
FROM $clean_sales
GROUP BY ALL
