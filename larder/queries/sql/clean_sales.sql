SELECT
    line_id,
    order_id,
    sale_day AS order_date,
    order_time,
    sku AS pizza_name_id,
    pizza_name,
    typed_quantity AS quantity,
    typed_unit_price AS unit_price,
    if(is_mismatch, expected_total, typed_total_price) AS total_price,
    regexp_replace(coalesce(pizza_category, 'Unknown'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS pizza_category,
    coalesce(upper(pizza_size), 'M') AS pizza_size,
    received_at
FROM $assessed_sales
WHERE is_kept
