-- Here and elsewhere, a ratio is cut off after one spare digit by integer division and then rounded.
WITH lines AS (FROM transactions_raw)
SELECT product_sk, min(product_id) AS sample_raw_product_id, product_category, unit_price,
       round((sum(discount_percent) * 1000)::HUGEINT // nullif(count(discount_percent), 0) * 0.001, 2)::DECIMAL(18,2)
           AS avg_discount_percent
FROM $keyed_lines
WHERE product_sk IS NOT NULL
GROUP BY ALL
