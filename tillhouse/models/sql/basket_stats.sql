SELECT count(*) AS total_baskets, count(*) FILTER (products > 1) AS multi_product_baskets,
       coalesce(max(products), 0) AS max_products
FROM (SELECT count(DISTINCT product_sk) AS products FROM $basket_lines GROUP BY basket)
