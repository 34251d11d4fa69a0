SELECT *, rank() OVER (PARTITION BY sale_year, sale_month ORDER BY category_revenue DESC NULLS FIRST)::INT
              AS category_rank
FROM (SELECT sale_year, sale_month, if(product_sk IS NULL, NULL, product_category) AS product_category,
             sum(total_amount)::DECIMAL(28,2) AS category_revenue
      FROM $fact_sales
      GROUP BY ALL)
