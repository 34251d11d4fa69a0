WITH months AS (
    SELECT customer_sk, product_category, date_trunc('month', sale_date)::DATE AS month, sum(total_amount) AS spend
    FROM $fact_sales
    WHERE customer_sk IS NOT NULL AND product_category IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
), snapshots AS (
    SELECT customer_sk, snapshot, product_category AS top_category
    FROM (SELECT DISTINCT customer_sk, month AS snapshot FROM months) JOIN months USING (customer_sk)
    WHERE month <= snapshot
    GROUP BY customer_sk, snapshot, product_category
    QUALIFY row_number() OVER (PARTITION BY customer_sk, snapshot
                               ORDER BY sum(spend) DESC NULLS FIRST, product_category) = 1
)
SELECT customer_sk, snapshot AS valid_from,
       lead(snapshot) OVER (PARTITION BY customer_sk ORDER BY snapshot) AS valid_to,
       top_category, valid_to IS NULL AS is_current
FROM (FROM snapshots
      QUALIFY top_category IS DISTINCT FROM lag(top_category) OVER (PARTITION BY customer_sk ORDER BY snapshot))
