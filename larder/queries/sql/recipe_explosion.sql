SELECT
    pizza_name_id,
    round_even(7 * units / sale_days, 0)::BIGINT AS predicted_qty_week,
    pizza_ingredients AS ingredient,
    items_qty_in_grams,
    predicted_qty_week * items_qty_in_grams AS total_grams
FROM $sku_totals JOIN $clean_recipes USING (pizza_name_id)
