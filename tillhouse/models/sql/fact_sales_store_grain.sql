FROM $fact_sales
