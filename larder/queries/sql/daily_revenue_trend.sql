SELECT
    *,
    CASE WHEN row_number() OVER (ORDER BY order_date) >= 7
        THEN avg(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) END AS rolling_7
FROM (SELECT order_date, coalesce(sum(total_price), 0) AS revenue FROM $clean_sales GROUP BY order_date)
