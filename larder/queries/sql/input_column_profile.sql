WITH cells AS (
    SELECT 'pizza_sales' AS table_name, unnest([
        {column_name: 'line_id', cell: line_id::VARCHAR, unreadable: NULL::BOOLEAN},
        ('order_id', order_id::VARCHAR, NULL),
        ('order_date', order_date, sale_day IS NULL),
        ('order_time', order_time, sale_time IS NULL),
        ('pizza_name_id', pizza_name_id, NULL),
        ('pizza_name', pizza_name, NULL),
        ('quantity', quantity, typed_quantity IS NULL),
        ('unit_price', unit_price, typed_unit_price IS NULL),
        ('total_price', total_price, typed_total_price IS NULL),
        ('pizza_category', pizza_category, NULL),
        ('pizza_size', pizza_size, NULL),
        ('received_at', received_at::VARCHAR, NULL)
    ], recursive := true)
    FROM $assessed_sales
    UNION ALL
    SELECT 'pizza_recipes', unnest([
        {column_name: 'pizza_name_id', cell: pizza_name_id, unreadable: NULL::BOOLEAN},
        ('pizza_name', pizza_name, NULL),
        ('pizza_ingredients', pizza_ingredients, NULL),
        ('items_qty_in_grams', items_qty_in_grams, grams IS NULL)
    ], recursive := true)
    FROM $assessed_recipes
)
SELECT
    table_name,
    column_name,
    count(*) AS n_rows,
    count(*) - count(cell) AS n_null,
    count(*) FILTER (regexp_full_match(cell, '[\s\v\x85\pZ]*')) AS n_blank,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN count(unreadable) > 0 THEN count(cell) FILTER (unreadable) END AS n_unreadable
FROM cells
GROUP BY ALL
