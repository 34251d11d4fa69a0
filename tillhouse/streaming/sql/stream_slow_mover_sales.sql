SELECT message_id, if(mart.product_sk IS NULL, 'new_product', 'slow_mover') AS alert, product_sk, sale_date, quantity,
       last_sold_date, (sale_date - last_sold_date)::INT AS days_since_last_sale
FROM $feed_fact LEFT JOIN $mart_slow_skus mart USING (product_sk)
WHERE product_sk IS NOT NULL AND (mart.product_sk IS NULL OR is_slow_mover)
