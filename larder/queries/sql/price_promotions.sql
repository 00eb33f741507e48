WITH sales AS (SELECT * FROM $clean_sales WHERE pizza_name_id IS NOT NULL AND unit_price > 0),
prices AS (
    SELECT pizza_name_id, order_date AS ds, unit_price AS price FROM sales GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY pizza_name_id, order_date ORDER BY count(*) DESC, unit_price DESC) = 1),
days AS (
    SELECT day.*, y, list_sort(list(other.price))[count(*) // 2 + 1] AS regular, day.price <= regular * 0.85::DOUBLE AS offer
    FROM prices AS day
    JOIN $daily_sku_series USING (pizza_name_id, ds)
    JOIN prices AS other ON other.pizza_name_id = day.pizza_name_id AND abs(other.ds - day.ds) <= 28
    GROUP BY day.pizza_name_id, day.ds, day.price, y),
runs AS (
    SELECT pizza_name_id, min(ds) AS start_date, max(ds) AS end_date, count(*)::INT AS offer_days,
           avg(1 - price / regular) AS discount, avg(y) AS offer_y
    FROM (SELECT *, count_if(NOT offer) OVER (PARTITION BY pizza_name_id ORDER BY ds) AS run FROM days)
    WHERE offer GROUP BY pizza_name_id, run)
SELECT runs.*, avg(y) AS usual_y, offer_y / usual_y AS uplift
FROM runs
LEFT JOIN days ON days.pizza_name_id = runs.pizza_name_id AND NOT offer AND ds BETWEEN start_date - 28 AND end_date + 28
GROUP BY runs.pizza_name_id, start_date, end_date, offer_days, discount, offer_y
