-- The marts of the history and the feed together. For two of them, a product that the history lacks has no price.
WITH known AS (SELECT product_sk FROM $dim_products),
known_lines AS (
    WITH lines AS (SELECT *, sale AS raw_line FROM $all_sale_lines sale)
    SELECT * EXCLUDE (is_known) REPLACE (if(is_known, price, NULL) AS price)
    FROM (SELECT unnest(raw_line), product_sk IN (FROM known) AS is_known FROM $keyed_lines)
)
SELECT model, stored_as, row_count, coalesce(total, 0)::DECIMAL(38,2) AS control_total
FROM (
    (WITH transactions_raw AS (FROM known_lines)
               SELECT 'mart_sales_kpis', 'table', count(*), sum(total_revenue) FROM $mart_sales_kpis
     UNION ALL SELECT 'mart_slow_skus', 'table', count(*), sum(total_revenue) FILTER (is_slow_mover)
               FROM $mart_slow_skus)
    UNION ALL
    (WITH transactions_raw AS $all_sale_lines
               SELECT 'mart_customer_segments', 'table', count(*), sum(total_revenue) FROM $mart_customer_segments
     UNION ALL SELECT 'mart_basket_recommendations', 'table', count(*), sum(cooccurrence_count)::BIGINT
               FROM $mart_basket_recommendations
     UNION ALL SELECT 'mart_multi_item_txns', 'view', count(*), sum(multi_item_txns)::BIGINT
               FROM $mart_multi_item_txns)
) report (model, stored_as, row_count, total)
