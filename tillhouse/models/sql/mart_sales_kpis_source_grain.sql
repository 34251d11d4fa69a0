WITH weighted_fact AS $fact_sales_source_grain
FROM $weighted_monthly_kpis
