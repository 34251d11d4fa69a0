WITH weighted_fact AS (SELECT *, 1::BIGINT AS copies FROM $fact_sales)
SELECT * REPLACE (total_revenue::DECIMAL(28,2) AS total_revenue, avg_order_value::DECIMAL(28,2) AS avg_order_value,
                  avg_discount_percent::DECIMAL(28,2) AS avg_discount_percent,
                  total_units_sold::BIGINT AS total_units_sold,
                  top_category_revenue::DECIMAL(28,2) AS top_category_revenue)
FROM $weighted_monthly_kpis
