WITH reach AS (
    SELECT product_sk AS sold_sk, count(DISTINCT customer_sk) AS distinct_customers, max(sale_date) AS last_sold_date
    FROM $fact_sales
    GROUP BY ALL
)
SELECT product_sk, product_category, unit_price, avg_discount_percent, distinct_customers, total_quantity_sold,
       total_revenue, last_sold_date, quantity_quartile + revenue_quartile = 2 AS is_slow_mover
FROM $sku_quartiles
LEFT JOIN $dim_products USING (product_sk)
JOIN reach ON sold_sk IS NOT DISTINCT FROM product_sk
