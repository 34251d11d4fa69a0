-- The fact row of each distinct message of the feed.
WITH lines AS (SELECT DISTINCT * FROM transactions_feed)
SELECT message_id, received_at::TIMESTAMP AS received_at, sales_sk, customer_sk, product_sk, store_sk, quantity,
       unit_price, total_amount, discount_percent, sale_date, sale_time, sale_year, sale_month, sale_week,
       payment_method, product_category, transaction_timestamp
FROM $keyed_lines
