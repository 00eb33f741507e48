SELECT pizza_name_id, sale_days, units, last_sale
FROM $sku_totals ANTI JOIN $clean_recipes USING (pizza_name_id)
WHERE sale_days < 20 OR last_sale > latest - 7
