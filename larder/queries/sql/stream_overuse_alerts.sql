WITH used AS (
    SELECT *, date_trunc('week', ds)::DATE + 6 AS week_end FROM $daily_ingredient_usage
), limits AS (
    SELECT ingredient, week_end + 7 AS week_end, round_even(sum(used_grams) * 1.1::DOUBLE, 0) AS limit_grams
    FROM used
    GROUP BY 1, 2
    HAVING sum(used_grams) > 0
), running AS (
    SELECT *, sum(used_grams) OVER (PARTITION BY ingredient, week_end ORDER BY ds) AS since_monday FROM used
)
SELECT ingredient, week_end, limit_grams, min(ds) AS alert_date, arg_min(since_monday, ds) AS used_grams
FROM running JOIN limits USING (ingredient, week_end)
WHERE since_monday > limit_grams
GROUP BY ingredient, week_end, limit_grams
