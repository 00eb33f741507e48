SELECT
    sheet_kind,
    sheet_id,
    len(titles)::INT AS n_columns,
    len(grid[2:]) AS n_rows,
    len(list_filter(grid, lambda fields: len(fields) <> len(titles))) AS ragged_rows,
    missing_columns,
    missing_columns = '' AS accepted
FROM $parsed_sheets
