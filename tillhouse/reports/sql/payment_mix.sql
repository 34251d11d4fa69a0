SELECT *, round((total_revenue * 10000000)::HUGEINT
                // nullif(sum(total_revenue) OVER (PARTITION BY sale_year, sale_month) * 100, 0)::HUGEINT * 0.001, 2)
              ::DECIMAL(28,2) AS revenue_share
FROM (SELECT sale_year, sale_month, payment_method, count(DISTINCT sales_sk) AS total_transactions,
             sum(total_amount)::DECIMAL(28,2) AS total_revenue
      FROM $fact_sales
      WHERE sale_date IS NOT NULL
      GROUP BY ALL)
