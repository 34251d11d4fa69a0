SELECT model, stored_as, row_count, coalesce(total, 0)::DECIMAL(38,2) AS control_total
FROM (
              SELECT 'clean_sales', 'view', count(*), sum(total_amount) FROM $clean_sales
    UNION ALL SELECT 'stg_sales', 'view', count(*), sum(quantity)::BIGINT FROM $stg_sales
    UNION ALL SELECT 'clean_stores', 'view', count(*), count(state_code) FROM $clean_stores
    UNION ALL SELECT 'dim_customers', 'table', count(*), count(*) FILTER (is_active) FROM $dim_customers
    UNION ALL SELECT 'dim_products', 'table', count(*), sum(unit_price) FROM $dim_products
    UNION ALL SELECT 'fact_sales', 'table', count(*), sum(total_amount) FROM $fact_sales
    UNION ALL SELECT 'mart_sales_kpis', 'table', count(*), sum(total_revenue) FROM $mart_sales_kpis
    UNION ALL SELECT 'mart_slow_skus', 'table', count(*), sum(total_revenue) FILTER (is_slow_mover)
              FROM $mart_slow_skus
    UNION ALL SELECT 'mart_basket_recommendations', 'table', count(*), sum(cooccurrence_count)::BIGINT
              FROM $mart_basket_recommendations
    UNION ALL SELECT 'mart_customer_segments', 'table', count(*), sum(total_revenue) FROM $mart_customer_segments
    UNION ALL SELECT 'mart_multi_item_txns', 'view', count(*), sum(multi_item_txns)::BIGINT
              FROM $mart_multi_item_txns
) report (model, stored_as, row_count, total)
