SELECT *, EXISTS (FROM $feed_fact fed WHERE fed.sale_year IS NOT DISTINCT FROM rebuilt.sale_year
                                        AND fed.sale_month IS NOT DISTINCT FROM rebuilt.sale_month) AS refreshed
FROM (WITH transactions_raw AS $all_sale_lines FROM $mart_sales_kpis) rebuilt
