SELECT sale_date, sale_year, sale_month, sale_week,
       if(product_sk IS NULL, NULL, product_category) AS product_category,
       count(DISTINCT sales_sk) AS total_transactions, sum(total_amount)::DECIMAL(28,2) AS total_revenue,
       sum(discount_percent)::DECIMAL(28,2) AS total_discount_percent, sum(quantity)::BIGINT AS total_quantity,
       avg(unit_price) AS avg_unit_price
FROM $fact_sales
GROUP BY ALL
