SELECT rebuilt.*,
       CASE WHEN stored.product_sk IS NULL THEN 'inserted' WHEN stored IS DISTINCT FROM rebuilt THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM (WITH transactions_raw AS $all_sale_lines FROM $dim_products) rebuilt
LEFT JOIN $dim_products stored ON stored.product_sk = rebuilt.product_sk
