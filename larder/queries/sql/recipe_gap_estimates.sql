WITH skus AS (SELECT * FROM $sku_catalog WHERE pizza_name IS NOT NULL),
listed AS (
    SELECT pizza_name_id, pizza_ingredients AS ingredient, sum(items_qty_in_grams) AS grams FROM $clean_recipes GROUP BY 1, 2),
known AS (SELECT * FROM skus JOIN listed USING (pizza_name_id) WHERE grams > 0),
weights AS (SELECT pizza_size, sum(grams) / count(DISTINCT pizza_name_id) AS weight FROM known GROUP BY 1),
gaps AS (
    SELECT skus.*, ingredient, 'no_grams' AS gap_kind FROM skus JOIN listed USING (pizza_name_id) WHERE grams <= 0
    UNION
    SELECT skus.*, ingredient, 'no_recipe' FROM skus JOIN known USING (pizza_name) WHERE skus.ingredients = 0)
SELECT gaps.pizza_name_id, gaps.ingredient, gap_kind, count(donor.grams) AS donors,
       avg(donor.grams * own.weight / donors.weight) AS estimated_grams, estimated_grams * gaps.units AS unrecorded_grams
FROM gaps
LEFT JOIN known AS donor USING (pizza_name, ingredient)
LEFT JOIN weights AS own ON own.pizza_size = gaps.pizza_size
LEFT JOIN weights AS donors ON donors.pizza_size = donor.pizza_size
GROUP BY gaps.pizza_name_id, gaps.ingredient, gap_kind, gaps.units
