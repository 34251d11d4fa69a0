WITH dated AS (FROM $fact_sales WHERE customer_sk IS NOT NULL AND sale_date IS NOT NULL),
members AS (
    SELECT customer_sk, date_trunc('month', min(sale_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated
    GROUP BY customer_sk
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_sk) AS active_customers,
       round(active_customers * 100000 // cohort_size * 0.001, 2)::DECIMAL(28,2) AS retention_percent,
       sum(total_amount)::DECIMAL(28,2) AS revenue
FROM dated JOIN members USING (customer_sk)
GROUP BY cohort_month, months_since, cohort_size
