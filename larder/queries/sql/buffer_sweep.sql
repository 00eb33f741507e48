WITH tried AS (
    SELECT *, round_even(prev_grams * factor, 0) - used_grams AS spare
    FROM (
        SELECT *, unnest([0, 5, 10, 20, 30, 50]) AS buffer_pct, unnest([1, 1.05, 1.1, 1.2, 1.3, 1.5])::DOUBLE AS factor
        FROM $weekly_ingredient_usage
        WHERE prev_grams IS NOT NULL
    )
)
SELECT
    ingredient,
    buffer_pct,
    count(*)::INT AS weeks,
    (count(*) FILTER (spare >= 0))::INT AS covered_weeks,
    coalesce(sum(spare) FILTER (spare >= 0), 0) AS surplus_grams,
    coalesce(sum(-spare) FILTER (spare < 0), 0) AS short_grams
FROM tried
GROUP BY ALL
