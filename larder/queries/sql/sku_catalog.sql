WITH sales AS (
    SELECT
        *,
        count(pizza_name) OVER (PARTITION BY pizza_name_id, pizza_name) AS name_lines,
        count(*) OVER (PARTITION BY pizza_name_id, pizza_category) AS category_lines,
        count(*) OVER (PARTITION BY pizza_name_id, pizza_size) AS size_lines
    FROM $clean_sales
    WHERE pizza_name_id IS NOT NULL
), sold AS (
    SELECT
        pizza_name_id,
        first(pizza_name ORDER BY name_lines DESC, pizza_name) AS pizza_name,
        first(pizza_category ORDER BY category_lines DESC, pizza_category) AS pizza_category,
        first(pizza_size ORDER BY size_lines DESC, pizza_size) AS pizza_size,
        min(order_date) AS first_sale,
        max(order_date) AS last_sale,
        sum(quantity) AS units
    FROM sales
    GROUP BY pizza_name_id
), made AS (
    SELECT pizza_name_id, count(DISTINCT pizza_ingredients)::INT AS ingredients, sum(items_qty_in_grams) AS recipe_grams
    FROM $clean_recipes
    GROUP BY pizza_name_id
)
SELECT * REPLACE (coalesce(units, 0) AS units, coalesce(ingredients, 0) AS ingredients)
FROM sold FULL JOIN made USING (pizza_name_id)
