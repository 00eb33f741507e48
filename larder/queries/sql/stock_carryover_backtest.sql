WITH RECURSIVE targets AS MATERIALIZED (
    SELECT ingredient, week_end, used_grams, round_even(prev_grams * 1.1::DOUBLE, 0) AS target_grams
    FROM $weekly_ingredient_usage
    WHERE prev_grams IS NOT NULL
), stock AS (
    SELECT ingredient, min(week_end) AS week_end, 0::DOUBLE AS opening_grams FROM targets GROUP BY ingredient
    UNION ALL
    SELECT ingredient, week_end + 7, greatest(opening_grams + greatest(target_grams - opening_grams, 0) - used_grams, 0)
    FROM stock JOIN targets USING (ingredient, week_end)
)
SELECT
    *,
    greatest(target_grams - opening_grams, 0) AS purchase_grams,
    greatest(used_grams - opening_grams - purchase_grams, 0) AS short_grams,
    greatest(opening_grams + purchase_grams - used_grams, 0) AS closing_grams
FROM targets JOIN stock USING (ingredient, week_end)
