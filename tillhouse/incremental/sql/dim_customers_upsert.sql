WITH rebuilt AS (
    WITH transactions_raw AS $all_sale_lines
    SELECT * REPLACE (coalesce(last_seen_at > TIMESTAMP '2025-04-01' - INTERVAL 90 DAY, false) AS is_active)
    FROM $dim_customers
)
SELECT rebuilt.*,
       CASE WHEN stored.is_active IS NULL THEN 'inserted' WHEN stored IS DISTINCT FROM rebuilt THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM rebuilt LEFT JOIN $dim_customers stored ON stored.customer_id IS NOT DISTINCT FROM rebuilt.customer_id
