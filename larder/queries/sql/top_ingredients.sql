SELECT
    rank,
    ingredient,
    with_buffer_kg,
    count(*) AS skus,
    first(pizza_name_id ORDER BY grams DESC, pizza_name_id) AS top_sku,
    max(grams) AS top_sku_grams
FROM $mean_purchase_run
JOIN (SELECT ingredient, pizza_name_id, sum(total_grams) AS grams FROM $recipe_explosion GROUP BY ALL) USING (ingredient)
WHERE rank <= 20
GROUP BY ALL
