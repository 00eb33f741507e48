SELECT *, y / typical_y AS ratio
FROM (
    SELECT pizza_name_id, ds, y, (count(*) OVER earlier)::INT AS history_days, median(y) OVER earlier AS typical_y
    FROM $daily_sku_series
    WINDOW earlier AS (PARTITION BY pizza_name_id ORDER BY ds ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
WHERE history_days >= 20 AND y > 3 * typical_y
