SELECT
    sheet_kind, sheet_id, row_no,
    if(missing_columns = '', 'ragged_record', 'missing_columns') AS reason, missing_columns, record
FROM $sheet_records
WHERE NOT is_readable
UNION ALL
SELECT sheet_kind, sheet_id, NULL, 'missing_columns', missing_columns, NULL
FROM $validate_sheets
WHERE NOT accepted AND n_rows = 0
