SELECT row_number() OVER (ORDER BY sum(quantity) DESC, pizza_name)::INT AS rank, pizza_name, sum(quantity) AS units
FROM $clean_sales
WHERE pizza_name IS NOT NULL
GROUP BY pizza_name
QUALIFY rank <= 20
