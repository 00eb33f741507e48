SELECT pizza_name_id, ds, coalesce(sold.y, 0) AS y, sold.y IS NULL AS is_filled
FROM (SELECT pizza_name_id, unnest(generate_series(first_sale, latest, INTERVAL 1 DAY))::DATE AS ds FROM $sku_totals)
LEFT JOIN $daily_sku_series AS sold USING (pizza_name_id, ds)
