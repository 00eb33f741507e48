WITH winners AS (
    SELECT * FROM sales_amendments
    WHERE amend_kind IN ('upsert', 'void')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY amended_at DESC, amendment_id DESC) = 1
)
SELECT *, false AS amended FROM pizza_sales ANTI JOIN winners USING (line_id)
UNION ALL BY NAME
SELECT * EXCLUDE (amendment_id, amended_at, amend_kind), amended_at AS received_at, true AS amended
FROM winners
WHERE amend_kind = 'upsert'
