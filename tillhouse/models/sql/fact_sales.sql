SELECT * EXCLUDE (copies) FROM $fact_sales_source_grain
