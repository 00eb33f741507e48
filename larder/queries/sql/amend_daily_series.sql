WITH amended_sales AS $merge_sales_amendments
SELECT
    pizza_name_id,
    ds,
    CASE WHEN stored.y IS NULL THEN 'insert' WHEN amended.y IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    stored.y AS old_y,
    amended.y AS new_y
FROM $daily_sku_series AS stored
FULL JOIN (WITH pizza_sales AS (FROM amended_sales) FROM $daily_sku_series) AS amended USING (pizza_name_id, ds)
WHERE coalesce(abs(stored.y - amended.y) > 1e-9, true)
