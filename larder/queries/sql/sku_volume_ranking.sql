SELECT
    (row_number() OVER by_units)::INT AS rank,
    pizza_name_id,
    units,
    sum(units) OVER by_units / sum(units) OVER () AS cumulative_share,
    sale_days,
    (latest - first_sale + 1)::INT AS calendar_days,
    units / sale_days AS mean_per_sale_day,
    units / calendar_days AS mean_per_calendar_day
FROM $sku_totals
WINDOW by_units AS (ORDER BY units DESC, pizza_name_id)
