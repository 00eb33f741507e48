WITH amended_sales AS $merge_sales_amendments,
revised_recipes AS (
    SELECT pizza_name_id, NULL AS pizza_name, ingredient AS pizza_ingredients, grams::VARCHAR AS items_qty_in_grams
    FROM $merge_recipe_revisions
)
SELECT
    ingredient,
    placed.with_buffer_grams AS old_grams,
    revised.with_buffer_grams AS new_grams,
    placed.rank AS old_rank,
    revised.rank AS new_rank,
    coalesce(new_grams, 0) - coalesce(old_grams, 0) AS change_grams
FROM $mean_purchase_run AS placed
FULL JOIN (
    WITH pizza_sales AS (FROM amended_sales), pizza_recipes AS (FROM revised_recipes) FROM $mean_purchase_run
) AS revised USING (ingredient)
