WITH days AS (
    SELECT product_id, sale_date, unit_price
    FROM $clean_sales
    WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY product_id, sale_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_date ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sale_date)
              - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY sale_date) AS run
    FROM days
)
SELECT product_id, min(sale_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       unit_price, count(*) AS selling_days, valid_to IS NULL AS is_current
FROM runs
GROUP BY product_id, unit_price, run
