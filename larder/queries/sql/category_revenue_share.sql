SELECT
    row_number() OVER (ORDER BY round(revenue, 6) DESC, pizza_category)::INT AS rank,
    *,
    round_even(100 * revenue / nullif(sum(revenue) OVER (), 0) * 10, 0) / 10 AS share_pct
FROM (SELECT pizza_category, coalesce(fsum(total_price), 0) AS revenue FROM $clean_sales GROUP BY pizza_category)
