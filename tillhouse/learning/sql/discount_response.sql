WITH points AS (
    SELECT product_category, (discount_percent::DECIMAL(38,2) * 100)::HUGEINT AS x, quantity::HUGEINT AS y
    FROM $fact_sales
    WHERE product_category IS NOT NULL AND quantity > 0 AND discount_percent BETWEEN 0 AND 100
), moments AS (
    SELECT product_category, count(*) AS line_count, avg(x) / 100 AS mean_discount, avg(y) AS mean_quantity,
           nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
           nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
           (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
    FROM points
    GROUP BY product_category
)
SELECT product_category, line_count, 100 * xy / xx AS slope, mean_quantity - slope * mean_discount AS intercept,
       xy * xy / (xx * yy) AS r_squared
FROM moments
