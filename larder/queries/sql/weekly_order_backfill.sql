WITH weekly AS (
    SELECT run_date, pizza_name_id, round_even(7 * sum(quantity) / count(DISTINCT order_date), 0) AS units
    FROM (SELECT DISTINCT date_trunc('week', received_at)::DATE + 7 AS run_date FROM pizza_sales)
    JOIN $clean_sales ON received_at < run_date
    GROUP BY ALL
), needs AS (
    SELECT
        run_date,
        pizza_ingredients AS ingredient,
        sum(units * items_qty_in_grams) AS required_grams,
        round_even(required_grams * 1.1::DOUBLE, 0) AS with_buffer_grams
    FROM weekly JOIN $clean_recipes USING (pizza_name_id)
    GROUP BY run_date, pizza_ingredients
)
SELECT
    run_date,
    row_number() OVER (PARTITION BY run_date ORDER BY with_buffer_grams DESC, ingredient)::INT AS rank,
    * EXCLUDE (run_date),
    with_buffer_grams / 1000 AS with_buffer_kg
FROM needs
