WITH RECURSIVE held AS (
    SELECT DISTINCT basket, product_sk, max(basket) OVER () AS all_baskets FROM $basket_lines
), occurrences AS (
    SELECT basket, [product_sk] AS members
    FROM held
    QUALIFY count(*) OVER (PARTITION BY product_sk) * 1000 >= greatest(all_baskets, 3000)
    UNION ALL
    SELECT basket, members || [product_sk]
    FROM occurrences JOIN held USING (basket)
    WHERE product_sk > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_sk) * 1000 >= greatest(all_baskets, 3000)
)
SELECT array_to_string(members, ',') AS itemset, len(members)::INT AS item_count, count(*) AS basket_count,
       basket_count / (SELECT max(basket) FROM held) AS support
FROM occurrences
GROUP BY members
