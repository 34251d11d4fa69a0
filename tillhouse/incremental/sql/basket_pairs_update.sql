SELECT rebuilt.*, rebuilt.cooccurrence_count - coalesce(stored.cooccurrence_count, 0) AS added_count
FROM (WITH transactions_raw AS $all_sale_lines FROM $mart_basket_recommendations) rebuilt
LEFT JOIN $mart_basket_recommendations stored USING (product_a, product_b)
