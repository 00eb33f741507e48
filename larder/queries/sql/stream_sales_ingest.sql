WITH distinct_lines AS (SELECT DISTINCT * REPLACE (NULL AS received_at) FROM pizza_sales)
SELECT * EXCLUDE (received_at)
FROM (WITH pizza_sales AS (FROM distinct_lines) FROM $clean_sales)
