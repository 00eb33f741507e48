-- Every raw recipe row with its trimmed keys and its grams, which are null if unreadable.
SELECT
    *,
    regexp_replace(pizza_name_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS sku,
    regexp_replace(pizza_ingredients, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS ingredient,
    CASE WHEN regexp_full_match(items_qty_in_grams, '[\s\v\d.eE+-]+')
        AND isfinite(try_cast(items_qty_in_grams AS DOUBLE))
        THEN try_cast(items_qty_in_grams AS DOUBLE) END AS grams,
    sku IS NOT NULL AND ingredient IS NOT NULL AS is_kept
FROM pizza_recipes
