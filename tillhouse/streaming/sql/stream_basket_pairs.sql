WITH transactions_raw AS $feed_sale_lines
FROM $pair_cooccurrence
WHERE product_a < product_b
