SELECT pizza_name_id, order_date AS ds, sum(quantity) AS y, count(*) AS n_lines, max(received_at) AS last_received
FROM $clean_sales
WHERE pizza_name_id IS NOT NULL
GROUP BY ALL
