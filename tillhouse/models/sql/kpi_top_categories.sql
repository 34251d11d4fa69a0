SELECT sale_year, sale_month, product_category AS top_category, category_revenue AS top_category_revenue
FROM $kpi_category_ranks
WHERE category_rank = 1
