SELECT *, round((total_spent * 10000000)::HUGEINT // nullif(customer_total_spent * 100, 0)::HUGEINT * 0.001, 2)
              ::DECIMAL(28,2) AS pct_of_spend
FROM (SELECT customer_sk, product_category, sum(total_amount)::DECIMAL(28,2) AS total_spent, count(*) AS total_txn,
             sum(sum(total_amount)) OVER (PARTITION BY customer_sk)::DECIMAL(28,2) AS customer_total_spent
      FROM $fact_sales
      WHERE customer_sk IS NOT NULL AND product_category IS NOT NULL
      GROUP BY customer_sk, product_category)
