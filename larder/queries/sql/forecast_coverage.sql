SELECT
    pizza_name_id,
    latest + 1 AS horizon_start,
    latest + 7 AS horizon_end,
    sale_days,
    last_sale,
    if(sale_days < 20, 'mean_fallback', 'seasonal_trend') AS method,
    if(sale_days < 20, 7, greatest(7 - (latest - last_sale), 0))::INT AS forecast_days,
    coalesce(list_position(dates, last_sale - 7) >= 20, false) AS mape_defined
FROM $sku_totals
