WITH owned AS (SELECT DISTINCT customer_sk, product_sk FROM $fact_sales WHERE customer_sk IS NOT NULL),
candidates AS (
    SELECT customer_sk, partner_sk AS product_sk, sum(cooccurrence_count)::BIGINT AS score, count(*) AS source_products
    FROM owned JOIN $product_top_partners USING (product_sk)
    GROUP BY customer_sk, partner_sk
)
SELECT customer_sk, row_number() OVER (PARTITION BY customer_sk ORDER BY score DESC, product_sk)::INT
           AS recommendation_rank,
       product_sk, score, source_products
FROM candidates ANTI JOIN owned USING (customer_sk, product_sk)
QUALIFY recommendation_rank <= 5
