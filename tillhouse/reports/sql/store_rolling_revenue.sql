WITH days AS (SELECT store_sk, sale_date, sum(coalesce(total_amount, 0)) AS takings FROM $fact_sales GROUP BY ALL)
SELECT store_sk, today.sale_date, today.takings::DECIMAL(28,2) AS revenue,
       sum(past.takings) FILTER (today.sale_date - past.sale_date < 7)::DECIMAL(28,2) AS revenue_7d,
       sum(past.takings) FILTER (today.sale_date - past.sale_date < 28)::DECIMAL(28,2) AS revenue_28d,
       sum(past.takings) FILTER (year(today.sale_date) = year(past.sale_date))::DECIMAL(28,2) AS revenue_ytd
FROM days today JOIN days past USING (store_sk)
WHERE past.sale_date <= today.sale_date
GROUP BY ALL
