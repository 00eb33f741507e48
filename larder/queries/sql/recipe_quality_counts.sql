WITH recipes AS $assessed_recipes
SELECT
    count(*) AS raw_rows,
    count(*) - count(grams) AS missing_grams,
    count(*) FILTER (NOT is_kept) AS dropped_rows,
    count(*) FILTER (is_kept) AS clean_rows,
    count(DISTINCT sku) FILTER (is_kept) AS skus,
    count(DISTINCT ingredient) FILTER (is_kept) AS ingredients,
    (
        SELECT count(*) FROM (SELECT 1 FROM recipes WHERE is_kept GROUP BY sku, ingredient HAVING count(*) > 1)
    ) AS repeated_pairs
FROM recipes
