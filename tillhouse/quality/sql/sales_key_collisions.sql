SELECT sales_sk, min(customer_sk) AS customer_sk, min(transaction_timestamp) AS transaction_timestamp,
       count(*) AS row_count, count(DISTINCT product_sk) AS product_count, count(DISTINCT store_sk) AS store_count,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM $fact_sales
GROUP BY sales_sk
HAVING greatest(product_count, store_count) > 1
