SELECT product_sk, sum(quantity)::BIGINT AS total_quantity_sold, sum(total_amount)::DECIMAL(28,2) AS total_revenue,
       ntile(4) OVER (ORDER BY sum(quantity) NULLS LAST, product_sk NULLS LAST)::INT AS quantity_quartile,
       ntile(4) OVER (ORDER BY sum(total_amount) NULLS LAST, product_sk NULLS LAST)::INT AS revenue_quartile
FROM $fact_sales
GROUP BY product_sk
