WITH used AS (
    SELECT date_trunc('week', ds)::DATE AS run_date, ingredient, sum(used_grams) AS grams
    FROM $daily_ingredient_usage
    GROUP BY ALL
)
SELECT
    run_date,
    ingredient,
    coalesce(with_buffer_grams, 0) AS ordered_grams,
    coalesce(grams, 0) AS used_grams,
    greatest(ordered_grams - used_grams, 0) AS surplus_grams,
    greatest(used_grams - ordered_grams, 0) AS short_grams
FROM $weekly_order_backfill FULL JOIN used USING (run_date, ingredient)
WHERE run_date IN (SELECT date_trunc('week', received_at)::DATE + 7 FROM pizza_sales)
    AND run_date + 6 <= (SELECT max(ds) FROM $daily_sku_series)
