SELECT
    sheet_id, row_no, cells[1] AS order_date, cells[2] AS order_time, cells[3] AS pizza_name_id,
    cells[4] AS pizza_name, cells[5] AS quantity, cells[6] AS unit_price, cells[7] AS total_price,
    cells[8] AS pizza_category, cells[9] AS pizza_size
FROM $sheet_records
WHERE sheet_kind = 'sales' AND is_readable
