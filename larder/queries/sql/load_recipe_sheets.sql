SELECT
    sheet_id, row_no, received_at,
    cells[1] AS pizza_name_id, cells[2] AS pizza_ingredients, cells[3] AS items_qty_in_grams
FROM $sheet_records
WHERE sheet_kind = 'recipe' AND is_readable
