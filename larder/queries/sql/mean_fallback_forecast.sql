SELECT
    pizza_name_id,
    latest + unnest(range(1, 8))::INT AS ds,
    units / sale_days AS yhat,
    0.7 * yhat AS yhat_lower,
    1.3 * yhat AS yhat_upper,
    'mean_fallback' AS method
FROM $sku_totals
WHERE sale_days < 20
