WITH uploaded_sales AS (
    SELECT *, NULL AS line_id, NULL AS order_id, NULL AS received_at
    FROM $load_sales_sheets
    WHERE sheet_id IN (SELECT min(sheet_id) FROM sales_sheets GROUP BY csv_text)
)
SELECT pizza_name_id, ds, coalesce(stored.y, 0) + coalesce(uploaded.y, 0) AS y, coalesce(uploaded.y, 0) AS sheet_units
FROM $daily_sku_series AS stored
FULL JOIN (WITH pizza_sales AS (FROM uploaded_sales) FROM $daily_sku_series) AS uploaded USING (pizza_name_id, ds)
