WITH tried AS (
    SELECT *, unnest([10, 20, 60, 365]) AS min_history
    FROM (SELECT *, unnest([7, 14, 28]) AS horizon_days FROM $sku_totals)
), planned AS (
    SELECT
        *,
        sale_days >= min_history AS is_modelled,
        if(is_modelled, greatest(horizon_days - (latest - last_sale), 0), horizon_days) AS forecast_days
    FROM tried
)
SELECT
    horizon_days,
    min_history,
    count(*) FILTER (NOT is_modelled) AS fallback_skus,
    count(*) FILTER (is_modelled) AS modelled_skus,
    count(*) FILTER (forecast_days = 0) AS dropped_skus,
    count(*) FILTER (forecast_days BETWEEN 1 AND horizon_days - 1) AS shortened_skus,
    sum(forecast_days)::BIGINT AS forecast_rows,
    coalesce(sum(units) FILTER (is_modelled), 0) AS modelled_units
FROM planned
GROUP BY ALL
