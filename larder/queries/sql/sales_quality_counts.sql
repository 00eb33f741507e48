SELECT
    count(*) AS raw_rows,
    count(*) FILTER (sale_day IS NULL) AS bad_dates,
    count(sale_day) FILTER (NOT is_kept) AS bad_quantity,
    count(*) FILTER (is_kept AND pizza_name_id IS NULL) AS missing_id,
    count(*) FILTER (is_kept AND is_mismatch) AS price_mismatch,
    count(*) FILTER (is_kept) AS clean_rows
FROM $assessed_sales
