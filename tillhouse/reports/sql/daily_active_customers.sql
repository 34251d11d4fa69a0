WITH visits AS (
    SELECT customer_sk, sale_date, sale_date - lag(sale_date) OVER (PARTITION BY customer_sk ORDER BY sale_date) AS gap
    FROM $fact_sales
    WHERE customer_sk IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY customer_sk, sale_date
), active AS (
    SELECT sale_date, count(DISTINCT customer_sk) AS active_customers
    FROM (SELECT customer_sk, sale_date + unnest(range(90))::INT AS sale_date FROM visits)
    GROUP BY ALL
)
SELECT sale_date, count(*) AS buying_customers, active_customers, count(*) - count(gap) AS new_customers,
       count(*) FILTER (gap > 90) AS reactivated_customers
FROM visits JOIN active USING (sale_date)
GROUP BY ALL
