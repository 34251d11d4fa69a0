-- The fact rows that lie in a basket, with that basket's number.
SELECT *, dense_rank() OVER (ORDER BY customer_sk, sale_date) AS basket
FROM $fact_sales
WHERE customer_sk IS NOT NULL AND product_sk IS NOT NULL AND sale_date IS NOT NULL
