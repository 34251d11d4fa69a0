-- The models rebuilt from the history and the feed together.
WITH customers AS $dim_customers_upsert
SELECT model, row_count, coalesce(total, 0)::DECIMAL(38,2) AS control_total
FROM (
    WITH transactions_raw AS $all_sale_lines
              SELECT 'fact_sales', count(*), sum(total_amount) FROM $fact_sales
    UNION ALL SELECT 'dim_customers', count(*), count(*) FILTER (is_active) FROM customers
    UNION ALL SELECT 'dim_products', count(*), sum(unit_price) FROM $dim_products
    UNION ALL SELECT 'mart_sales_kpis', count(*), sum(total_revenue) FROM $mart_sales_kpis
    UNION ALL SELECT 'mart_basket_recommendations', count(*), sum(cooccurrence_count)::BIGINT
              FROM $mart_basket_recommendations
) report (model, row_count, total)
