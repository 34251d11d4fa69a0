SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_sk)::INT AS r_score,
       ntile(5) OVER (ORDER BY visit_days, customer_sk)::INT AS f_score,
       ntile(5) OVER (ORDER BY total_spent, customer_sk)::INT AS m_score
FROM (SELECT customer_sk, (DATE '2025-01-01' - max(sale_date))::INT AS recency_days,
             count(DISTINCT sale_date) AS visit_days, sum(coalesce(total_amount, 0))::DECIMAL(28,2) AS total_spent
      FROM $fact_sales
      WHERE customer_sk IS NOT NULL AND sale_year < 2025
      GROUP BY ALL)
