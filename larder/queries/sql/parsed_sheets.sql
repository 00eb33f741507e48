-- Every uploaded sheet with its records as written and as lists of cells, the header first.
WITH sheets AS (
    SELECT 'sales' AS sheet_kind, *, [
        'order_date', 'order_time', 'pizza_name_id', 'pizza_name', 'quantity',
        'unit_price', 'total_price', 'pizza_category', 'pizza_size'
    ] AS needed
    FROM sales_sheets
    UNION ALL
    SELECT 'recipe', *, ['pizza_name_id', 'pizza_ingredients', 'Items_Qty_In_Grams'] FROM recipe_sheets
), split AS (
    SELECT *, regexp_extract_all(
        regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
    ) AS records
    FROM sheets
), unquoted AS (
    SELECT *, list_transform(records, lambda record: list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    )) AS grid
    FROM split
), headed AS (
    SELECT *, list_transform(coalesce(grid[1], []), lambda title: if(
        sheet_kind = 'recipe', regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), title
    )) AS titles
    FROM unquoted
)
SELECT *, coalesce(
    array_to_string(list_filter(needed, lambda title: NOT list_contains(titles, title)), ','), ''
) AS missing_columns
FROM headed
