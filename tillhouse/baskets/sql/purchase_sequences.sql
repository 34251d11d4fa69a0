WITH visits AS (
    SELECT DISTINCT customer_sk, product_category AS category, sale_date
    FROM $fact_sales
    WHERE customer_sk IS NOT NULL AND category IS NOT NULL AND sale_date IS NOT NULL
), spans AS (
    SELECT customer_sk, category, min(sale_date) AS earliest, max(sale_date) AS latest FROM visits GROUP BY ALL
), twos AS (
    SELECT customer_sk, spans.category AS first_category, visits.category AS second_category, min(sale_date) AS reached
    FROM spans JOIN visits USING (customer_sk)
    WHERE earliest < sale_date
    GROUP BY ALL
), shown AS (
    SELECT first_category, second_category, category AS third_category
    FROM twos JOIN spans USING (customer_sk)
    WHERE reached < latest
    UNION ALL SELECT first_category, second_category, NULL FROM twos
)
SELECT *, count(*) AS customer_count
FROM shown
GROUP BY ALL
HAVING customer_count >= 3 AND customer_count * 10 >= (SELECT count(DISTINCT customer_sk) FROM visits)
