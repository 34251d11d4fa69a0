SELECT DISTINCT * EXCLUDE (top_category, top_category_revenue) FROM $mart_sales_kpis
