WITH used AS (
    SELECT ingredient, date_trunc('week', ds)::DATE + 6 AS week_end, sum(used_grams) AS grams
    FROM $daily_ingredient_usage
    GROUP BY ALL
), finished_weeks AS (
    SELECT ingredient, unnest(generate_series(first_week, latest, INTERVAL 7 DAY))::DATE AS week_end
    FROM (
        SELECT ingredient, min(week_end) AS first_week, (SELECT max(ds) FROM $daily_sku_series) AS latest
        FROM used
        GROUP BY ingredient
    )
)
SELECT
    ingredient,
    week_end,
    coalesce(grams, 0) AS used_grams,
    lag(used_grams) OVER in_order AS prev_grams,
    lag(used_grams, 52) OVER in_order AS year_ago_grams
FROM finished_weeks LEFT JOIN used USING (ingredient, week_end)
WINDOW in_order AS (PARTITION BY ingredient ORDER BY week_end)
