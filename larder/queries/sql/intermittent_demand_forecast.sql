SELECT *, 7 * smoothed_units / smoothed_gap AS next_week_units
FROM (
    SELECT
        pizza_name_id,
        sale_days,
        list_reduce(amounts, lambda level, y: level + (y - level) / 10) AS smoothed_units,
        list_reduce(
            if(
                sale_days = 1,
                [latest - last_sale + 1],
                list_transform(range(1, sale_days), lambda i: dates[i + 1] - dates[i])
            )::DOUBLE[],
            lambda level, gap: level + (gap - level) / 10
        ) AS smoothed_gap
    FROM $sku_totals
)
