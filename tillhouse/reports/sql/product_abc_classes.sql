SELECT *, row_number() OVER best_first AS revenue_position,
       sum(total_revenue) OVER best_first::DECIMAL(28,2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - total_revenue < 0.80 * sum(total_revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - total_revenue < 0.95 * sum(total_revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_sk, sum(total_amount)::DECIMAL(28,2) AS total_revenue FROM $fact_sales GROUP BY ALL)
WHERE product_sk IS NOT NULL AND total_revenue > 0
WINDOW best_first AS (ORDER BY total_revenue DESC, product_sk)
