SELECT 'pizza_sales' AS table_name, count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE pizza_sales)) AS n_columns
FROM pizza_sales
UNION ALL
SELECT 'pizza_recipes', count(*), (SELECT count(*)::INT FROM (DESCRIBE pizza_recipes))
FROM pizza_recipes
