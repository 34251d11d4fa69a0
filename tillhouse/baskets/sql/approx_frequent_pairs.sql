SELECT product_a, product_b, cooccurrence_count AS estimated_count,
       sum(cooccurrence_count) OVER ()::BIGINT AS total_count
FROM $pair_cooccurrence
WHERE product_a < product_b
QUALIFY estimated_count * 2500 >= total_count
