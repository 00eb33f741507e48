SELECT pizza_name_id, ingredient, sum(grams) AS grams, sheet_id
FROM (
    FROM $recipe_versions
    QUALIFY rank() OVER (PARTITION BY pizza_name_id ORDER BY received_at DESC, sheet_id DESC) = 1
)
GROUP BY pizza_name_id, ingredient, sheet_id
