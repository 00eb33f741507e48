WITH lines AS $assessed_sales
SELECT line_id, received_at, 'missing_id' AS finding, pizza_name AS raw_value, sku AS new_id, NULL::DOUBLE AS new_total
FROM lines WHERE is_kept AND pizza_name_id IS NULL
UNION ALL
SELECT line_id, received_at, 'price_mismatch', total_price, NULL, expected_total FROM lines WHERE is_kept AND is_mismatch
UNION ALL
SELECT line_id, received_at, 'bad_date', order_date, NULL, NULL FROM lines WHERE sale_day IS NULL
UNION ALL
SELECT line_id, received_at, 'bad_quantity', quantity, NULL, NULL FROM lines WHERE sale_day IS NOT NULL AND NOT is_kept
