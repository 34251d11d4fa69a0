WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_category) AS baskets, max(basket) OVER () AS all_baskets
    FROM (SELECT DISTINCT basket, product_category FROM $basket_lines)
)
SELECT one.product_category AS category_a, other.product_category AS category_b,
       one.baskets AS baskets_a, other.baskets AS baskets_b, count(*) AS baskets_both,
       baskets_both / baskets_a AS confidence, confidence / (baskets_b / max(one.all_baskets)) AS lift
FROM held one JOIN held other USING (basket)
WHERE category_a <> category_b
GROUP BY category_a, category_b, baskets_a, baskets_b
