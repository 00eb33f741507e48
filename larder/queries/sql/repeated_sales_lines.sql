WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY line_id, order_id, order_date, order_time, pizza_name_id, pizza_name,
            quantity, unit_price, total_price, pizza_category, pizza_size
    ) AS copy_number
    FROM $assessed_sales
)
SELECT
    line_id,
    count(*) AS n_rows,
    count(*) FILTER (copy_number = 1) AS n_versions,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    coalesce(sum(typed_quantity) FILTER (is_kept AND copy_number > 1), 0) AS surplus_units
FROM copies
GROUP BY line_id
HAVING count(*) > 1
