WITH transactions_raw AS $feed_sale_lines
SELECT customer_sk, min(transaction_timestamp) AS first_seen_at, max(transaction_timestamp) AS last_seen_at,
       count(*) AS line_count, sum(total_amount)::DECIMAL(28,2) AS total_spent, top_category, top_category_spend
FROM $feed_fact LEFT JOIN $customer_top_category USING (customer_sk)
WHERE customer_sk IS NOT NULL
GROUP BY ALL
