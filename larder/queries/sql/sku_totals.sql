-- Each SKU's totals and series, beside the latest sale day of all SKUs.
SELECT
    pizza_name_id,
    sum(y) AS units,
    count(*)::INT AS sale_days,
    min(ds) AS first_sale,
    max(ds) AS last_sale,
    max(max(ds)) OVER () AS latest,
    list(ds ORDER BY ds) AS dates,
    list(y ORDER BY ds) AS amounts
FROM $daily_sku_series
GROUP BY pizza_name_id
