WITH fact AS $fact_sales, customers AS $dim_customers, products AS $dim_products, stores AS $clean_stores,
uses (model, key_column, key, is_orphan) AS (
              SELECT 'dim_customers', 'customer_sk', customer_sk, NULL::BOOLEAN FROM customers
    UNION ALL SELECT 'dim_products', 'product_sk', product_sk, NULL FROM products
    UNION ALL SELECT 'clean_stores', 'store_id', store_id, NULL FROM stores
    UNION ALL SELECT 'fact_sales', 'sales_sk', sales_sk, NULL FROM fact
    UNION ALL SELECT 'fact_sales', 'customer_sk', customer_sk,
                     NOT EXISTS (FROM customers c WHERE c.customer_sk = fact.customer_sk) FROM fact
    UNION ALL SELECT 'fact_sales', 'product_sk', product_sk,
                     NOT EXISTS (FROM products p WHERE p.product_sk = fact.product_sk) FROM fact
    UNION ALL SELECT 'fact_sales', 'store_sk', store_sk, NOT EXISTS (FROM stores WHERE store_id = store_sk) FROM fact
), checks (model, key_column, is_reference) AS (
    VALUES ('dim_customers', 'customer_sk', false), ('dim_products', 'product_sk', false),
           ('clean_stores', 'store_id', false), ('fact_sales', 'sales_sk', false),
           ('fact_sales', 'customer_sk', true), ('fact_sales', 'product_sk', true), ('fact_sales', 'store_sk', true)
)
SELECT model, key_column, count(key_rows) AS row_count, count(key_rows) - count(key) AS null_rows,
       count(DISTINCT key) AS distinct_keys, count(DISTINCT key) FILTER (key_rows > 1) AS repeated_keys,
       coalesce(max(key_rows), 0) AS max_rows_per_key,
       if(is_reference, count(key) FILTER (is_orphan), NULL) AS orphan_rows
FROM checks
LEFT JOIN (SELECT *, count(key) OVER (PARTITION BY model, key_column, key) AS key_rows FROM uses)
    USING (model, key_column)
GROUP BY model, key_column, is_reference
