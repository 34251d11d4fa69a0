-- The monthly KPIs of the relation `weighted_fact`, whose rows count `copies` times.
WITH sold AS (
    SELECT *, if(product_sk IS NULL, NULL, product_category) AS category,
           total_amount::DECIMAL(38,2) * copies AS amount, discount_percent::DECIMAL(38,2) * copies AS discount
    FROM weighted_fact
), months AS (
    SELECT sale_year, sale_month, count(DISTINCT sale_date) AS active_days,
           count(DISTINCT (sales_sk, category)) AS total_transactions, sum(amount) AS total_revenue,
           round((total_revenue * 1000)::HUGEINT // total_transactions * 0.001, 2) AS avg_order_value,
           round((sum(discount) * 1000)::HUGEINT // total_transactions * 0.001, 2) AS avg_discount_percent,
           sum(quantity * copies)::DECIMAL(38,0) AS total_units_sold
    FROM sold
    GROUP BY sale_year, sale_month
), winners AS (
    SELECT sale_year, sale_month, category AS top_category, sum(amount) AS top_category_revenue
    FROM sold
    GROUP BY sale_year, sale_month, category
    QUALIFY rank() OVER (PARTITION BY sale_year, sale_month ORDER BY top_category_revenue DESC NULLS FIRST) = 1
)
FROM months LEFT JOIN winners USING (sale_year, sale_month)
