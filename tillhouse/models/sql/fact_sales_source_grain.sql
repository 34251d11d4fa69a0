WITH lines AS (FROM transactions_raw)
SELECT sales_sk, customer_sk, product_sk, store_sk, quantity, unit_price, total_amount, discount_percent,
       sale_date, sale_time, sale_year, sale_month, sale_week, payment_method, product_category,
       transaction_timestamp, greatest(count(store_location) OVER (PARTITION BY store_location), 1) AS copies
FROM $keyed_lines
