-- Every raw order line with its typed cells and what cleaning finds in it.
WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            order_date, '[\s\v]*(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4})[\s\v]*'
        ) THEN try_strptime(order_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE END AS any_day,
        CASE WHEN regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(order_time AS TIME) END AS sale_time,
        CASE WHEN regexp_full_match(COLUMNS('^(quantity|unit_price|total_price)$'), '[\s\v\d.eE+-]+')
            AND isfinite(try_cast(COLUMNS('^(quantity|unit_price|total_price)$') AS DOUBLE))
            THEN try_cast(COLUMNS('^(quantity|unit_price|total_price)$') AS DOUBLE) END AS "typed_\1"
    FROM pizza_sales
)
SELECT
    *,
    CASE WHEN year(any_day) BETWEEN 1678 AND 2261 THEN any_day END AS sale_day,
    sale_day IS NOT NULL AND coalesce(typed_quantity > 0, false) AS is_kept,
    coalesce(pizza_name_id, regexp_replace(lower(pizza_name), '[^a-z0-9]', '_', 'g')) AS sku,
    round_even(typed_quantity * typed_unit_price * 100, 0) / 100 AS expected_total,
    coalesce(abs(round_even(typed_total_price * 100, 0) / 100 - expected_total) > 0.05::DOUBLE, false) AS is_mismatch
FROM typed
