SELECT 'daily_revenue_trend' AS report, count(*) AS n_rows, coalesce(sum(revenue), 0) AS total FROM $daily_revenue_trend
UNION ALL SELECT 'category_revenue_share', count(*), coalesce(sum(revenue), 0) FROM $category_revenue_share
UNION ALL SELECT 'top_products', count(*), coalesce(sum(units), 0) FROM $top_products
UNION ALL SELECT 'monthly_category_units', count(*), coalesce(sum(units), 0) FROM $monthly_category_units
UNION ALL SELECT 'weekday_units', count(*), coalesce(sum(units), 0) FROM $weekday_units
UNION ALL SELECT 'weekday_hour_heatmap', count(*), coalesce(sum(units), 0) FROM $weekday_hour_heatmap
UNION ALL SELECT 'price_histogram', count(*), coalesce(sum(n_lines), 0) FROM $price_histogram
