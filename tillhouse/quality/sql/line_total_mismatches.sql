WITH judged AS MATERIALIZED (FROM $fact_sales WHERE coalesce(discount_percent, 0) BETWEEN 0 AND 100)
SELECT sales_sk, store_sk, sale_date, quantity, unit_price, discount_percent, total_amount,
       round(unit_price::DECIMAL(38,2) * quantity * (100 - coalesce(discount_percent, 0)) * 0.01, 2)::DECIMAL(28,2)
           AS expected_amount,
       (total_amount - expected_amount)::DECIMAL(28,2) AS difference
FROM judged
WHERE abs(difference) > 0.05
