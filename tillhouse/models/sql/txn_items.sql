SELECT customer_sk, transaction_timestamp, len(list_distinct(list(product_sk))) AS product_count
FROM $fact_sales
GROUP BY ALL
