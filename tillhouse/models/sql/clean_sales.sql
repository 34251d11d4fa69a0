WITH lines AS (FROM transactions_raw)
SELECT customer_id, product_id, quantity, parsed_ts, sale_date, sale_time, sale_year, sale_month, sale_week,
       unit_price, total_amount, discount_percent, payment_method, product_category, store_location,
       transaction_timestamp
FROM $cleaned_lines
