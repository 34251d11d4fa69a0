SELECT product_a AS product_sk,
       row_number() OVER (PARTITION BY product_a ORDER BY cooccurrence_count DESC, product_b)::INT AS partner_rank,
       product_b AS partner_sk, product_category AS partner_category, unit_price AS partner_price,
       cooccurrence_count, last_seen_date
FROM $pair_cooccurrence JOIN $dim_products partner ON partner.product_sk = product_b
QUALIFY partner_rank <= 10
