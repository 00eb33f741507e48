SELECT
    pizza_name_id,
    ds,
    y,
    last_sale - 7 AS cutoff,
    if(ds <= cutoff, 'train', 'validate') AS split,
    sale_days,
    (count(*) FILTER (ds <= last_sale - 7) OVER (PARTITION BY pizza_name_id))::INT AS train_days
FROM $daily_sku_series JOIN $sku_totals USING (pizza_name_id)
