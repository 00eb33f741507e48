WITH timed AS (
    SELECT *, try_cast(order_time AS TIME) AS sale_time, received_at > order_date + sale_time + INTERVAL 48 HOUR AS is_late
    FROM $clean_sales
    WHERE regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT
    order_date AS ds,
    hour(sale_time)::INT AS hour,
    pizza_category,
    count(*) FILTER (NOT is_late) AS n_lines,
    coalesce(sum(quantity) FILTER (NOT is_late), 0) AS units,
    coalesce(sum(total_price) FILTER (NOT is_late), 0) AS revenue,
    count(*) FILTER (is_late) AS late_lines
FROM timed
GROUP BY ALL
