-- All clean rows of every version of every recipe. An original has no sheet and precedes all revisions.
SELECT
    pizza_name_id, pizza_ingredients AS ingredient, items_qty_in_grams AS grams,
    NULL::BIGINT AS sheet_id, TIMESTAMP '0001-01-01' AS received_at
FROM $clean_recipes
UNION ALL
SELECT sku, ingredient, coalesce(grams, 0), sheet_id, received_at
FROM (WITH pizza_recipes AS $load_recipe_sheets FROM $assessed_recipes)
WHERE is_kept
