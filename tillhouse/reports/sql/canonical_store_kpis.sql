SELECT *, round((total_revenue * 1000)::HUGEINT // total_transactions * 0.001, 2)::DECIMAL(28,2) AS avg_order_value,
       if(total_revenue IS NULL, NULL,
          rank() OVER (PARTITION BY sale_year, sale_month ORDER BY total_revenue DESC NULLS LAST))::INT AS revenue_rank
FROM (SELECT canonical_store_id, store_location, sale_year, sale_month, count(DISTINCT store_sk) AS spelling_count,
             count(DISTINCT sales_sk) AS total_transactions, count(DISTINCT customer_sk) AS distinct_customers,
             count(DISTINCT sale_date) AS active_days, sum(total_amount)::DECIMAL(28,2) AS total_revenue,
             sum(quantity)::BIGINT AS total_units_sold
      FROM $canonical_sales JOIN $dim_stores ON store_id = canonical_store_id
      GROUP BY ALL)
