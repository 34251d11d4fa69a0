WITH transactions_raw AS $feed_sale_lines
SELECT * EXCLUDE (sale_year, sale_month, sale_week, avg_unit_price) FROM $kpi_daily_category
