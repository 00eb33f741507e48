WITH variants AS (
    SELECT
        pizza_name_id, pizza_name, pizza_size, count(*) AS n_lines, sum(quantity) AS units,
        pizza_name_id IN (SELECT pizza_name_id FROM $clean_recipes) AS is_matched
    FROM $clean_sales
    WHERE pizza_name IS NOT NULL
    GROUP BY pizza_name_id, pizza_name, pizza_size
), usual AS (
    SELECT pizza_name, pizza_size, pizza_name_id AS suggested_id, n_lines AS support
    FROM variants
    WHERE is_matched
    QUALIFY row_number() OVER (PARTITION BY pizza_name, pizza_size ORDER BY n_lines DESC, pizza_name_id) = 1
)
SELECT pizza_name_id, pizza_name, pizza_size, n_lines, units, suggested_id, coalesce(support, 0) AS support
FROM variants LEFT JOIN usual USING (pizza_name, pizza_size)
WHERE NOT is_matched
