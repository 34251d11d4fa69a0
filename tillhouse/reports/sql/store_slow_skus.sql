SELECT shelf.*, is_slow_mover AS slow_in_chain
FROM (SELECT store_sk, product_sk, sum(quantity)::BIGINT AS total_quantity_sold,
             sum(total_amount)::DECIMAL(28,2) AS total_revenue, max(sale_date) AS last_sold_date
      FROM $fact_sales
      WHERE store_sk IS NOT NULL AND product_sk IS NOT NULL
      GROUP BY store_sk, product_sk
      QUALIFY ntile(4) OVER (PARTITION BY store_sk ORDER BY total_quantity_sold NULLS LAST, product_sk) = 1
          AND ntile(4) OVER (PARTITION BY store_sk ORDER BY total_revenue NULLS LAST, product_sk) = 1) shelf
JOIN $mart_slow_skus USING (product_sk)
