SELECT
    ingredient,
    date_trunc('month', ds)::DATE AS month_start,
    sum(y * grams) AS used_grams,
    coalesce(sum(y * grams) FILTER (sheet_id IS NOT NULL), 0) AS revised_grams
FROM (
    FROM $daily_sku_series JOIN $recipe_versions USING (pizza_name_id)
    WHERE received_at < ds
    QUALIFY rank() OVER (PARTITION BY pizza_name_id, ds ORDER BY received_at DESC, sheet_id DESC) = 1
)
GROUP BY ALL
