SELECT
    pizza_ingredients AS ingredient, ds, sum(y * items_qty_in_grams) AS used_grams, count(DISTINCT pizza_name_id) AS skus
FROM $daily_sku_series JOIN $clean_recipes USING (pizza_name_id)
GROUP BY ALL
