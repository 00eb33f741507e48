SELECT
    depth,
    if(depth >= 1, strftime(order_date, '%Y-%m'), 'ALL') AS sale_month,
    if(depth >= 2, pizza_category, 'ALL') AS pizza_category,
    if(depth >= 3, pizza_size, 'ALL') AS pizza_size,
    count(*) AS n_lines,
    sum(quantity) AS units,
    coalesce(fsum(total_price), 0) AS revenue,
    count(DISTINCT order_id) AS n_orders
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM $clean_sales)
GROUP BY 1, 2, 3, 4
