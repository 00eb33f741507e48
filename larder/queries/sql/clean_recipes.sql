SELECT sku AS pizza_name_id, pizza_name, ingredient AS pizza_ingredients, coalesce(grams, 0) AS items_qty_in_grams
FROM $assessed_recipes
WHERE is_kept
