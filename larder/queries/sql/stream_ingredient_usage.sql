SELECT ingredient, period_end, sum(used_grams) AS used_grams
FROM (SELECT *, ds + unnest(range(7))::INT AS period_end FROM $daily_ingredient_usage)
GROUP BY ingredient, period_end
