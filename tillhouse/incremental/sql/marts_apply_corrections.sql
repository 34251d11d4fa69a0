-- The four models rebuilt from the history and the corrected feed together.
WITH transactions_feed AS $corrected_feed,
transactions_raw AS $all_sale_lines
SELECT 'dim_customers' AS model,
       * REPLACE (coalesce(last_seen_at > TIMESTAMP '2025-04-01' - INTERVAL 90 DAY, false) AS is_active)
FROM $dim_customers
UNION ALL BY NAME SELECT 'dim_products' AS model, * FROM $dim_products
UNION ALL BY NAME SELECT 'mart_sales_kpis' AS model, * FROM $mart_sales_kpis
UNION ALL BY NAME SELECT 'mart_basket_recommendations' AS model, * FROM $mart_basket_recommendations
