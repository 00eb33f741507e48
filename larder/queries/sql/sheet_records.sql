-- Every data record of the uploaded sheets, with the needed cells in their declared order.
WITH numbered AS (
    SELECT
        sheet_kind, sheet_id, received_at, missing_columns, needed, titles,
        generate_subscripts(records, 1)::INT - 1 AS row_no, unnest(records) AS record, unnest(grid) AS fields
    FROM $parsed_sheets
)
SELECT
    *,
    missing_columns = '' AND len(fields) = len(titles) AS is_readable,
    list_transform(needed, lambda title: nullif(fields[list_position(titles, title)], '')) AS cells
FROM numbered
WHERE row_no > 0
