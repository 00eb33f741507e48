SELECT row_number() OVER (ORDER BY with_buffer_grams DESC, ingredient)::INT AS rank, *
FROM (
    SELECT
        ingredient,
        sum(total_grams) AS required_grams,
        round_even(required_grams * 1.1::DOUBLE, 0) AS with_buffer_grams,
        with_buffer_grams / 1000 AS with_buffer_kg
    FROM $recipe_explosion
    GROUP BY ingredient
)
