WITH prices AS (
    SELECT pizza_size, unit_price FROM $clean_sales
    WHERE unit_price IS NOT NULL AND pizza_size IN ('S', 'M', 'L', 'XL', 'XXL')
), bins AS (
    SELECT
        pizza_size,
        min(unit_price) - if(count(DISTINCT unit_price) = 1, 0.5, 0) AS lo,
        max(unit_price) + if(count(DISTINCT unit_price) = 1, 0.5, 0) AS hi,
        unnest(range(30))::INT AS bin
    FROM prices
    GROUP BY pizza_size
)
SELECT
    pizza_size,
    bin,
    lo + bin * (hi - lo) / 30 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
    count(*) FILTER (bin = least(floor((unit_price - lo) * 30 / (hi - lo)), 29)) AS n_lines
FROM bins JOIN prices USING (pizza_size)
GROUP BY ALL
