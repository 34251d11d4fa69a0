WITH products AS $mart_slow_skus
SELECT DISTINCT ON (slow.product_sk)
       slow.product_sk, slow.product_category, slow.unit_price, product_b AS partner_sk, cooccurrence_count,
       (slow.unit_price::DECIMAL(28,2) + fast.unit_price)::DECIMAL(28,2) AS bundle_price
FROM products slow
LEFT JOIN ($pair_cooccurrence JOIN products fast ON fast.product_sk = product_b AND NOT fast.is_slow_mover)
    ON slow.product_sk = product_a
WHERE slow.is_slow_mover AND slow.product_sk IS NOT NULL
ORDER BY slow.product_sk, cooccurrence_count DESC, fast.total_revenue DESC NULLS LAST, product_b
