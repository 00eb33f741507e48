WITH origins AS (
    SELECT
        pizza_name_id,
        round_even(7 * sum(y) OVER so_far / count(*) FILTER (NOT is_filled) OVER so_far, 0) AS predicted,
        sum(y) OVER (so_far ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS actual
    FROM $gap_filled_series
    WINDOW so_far AS (PARTITION BY pizza_name_id ORDER BY ds)
    QUALIFY isodow(ds) = 7 AND ds + 7 <= max(ds) OVER ()
)
SELECT
    pizza_name_id,
    count(*)::INT AS weeks,
    sum(predicted)::BIGINT AS predicted_units,
    sum(actual) AS actual_units,
    sum(abs(predicted - actual)) AS abs_error,
    abs_error / nullif(actual_units, 0) AS wape
FROM origins
GROUP BY pizza_name_id
