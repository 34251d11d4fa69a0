SELECT ['state_category', 'state', 'category', 'total'][grouping(state_code, product_category) + 1] AS level,
       state_code, product_category, count(*) AS line_count, count(DISTINCT customer_sk) AS distinct_customers,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM $fact_sales LEFT JOIN $dim_stores ON store_id = store_sk
GROUP BY CUBE (state_code, product_category)
HAVING line_count > 0
