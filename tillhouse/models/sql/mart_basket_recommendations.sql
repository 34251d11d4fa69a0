WITH bought AS $basket_lines
SELECT one.product_sk AS product_a, other.product_sk AS product_b, count(*) AS cooccurrence_count,
       round(count(*) * 100000 // (SELECT max(basket) FROM bought) * 0.001, 2)::DECIMAL(28,2) AS support,
       max(one.sale_date) AS last_seen_date
FROM bought one JOIN bought other USING (basket)
WHERE product_a <> product_b
GROUP BY product_a, product_b
