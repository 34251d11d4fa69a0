WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY product_sk) AS baskets
    FROM (SELECT DISTINCT basket, product_sk FROM $basket_lines)
), links AS (
    SELECT one.product_sk AS member, other.product_sk AS neighbour
    FROM held one JOIN held other USING (basket)
    WHERE member <> neighbour
    GROUP BY member, neighbour, one.baskets, other.baskets
    HAVING count(*) >= 3 AND count(*) * 20 >= one.baskets + other.baskets - count(*)
), reached AS (
    SELECT member AS product_sk, count(*) AS link_count, member FROM links GROUP BY member
    UNION SELECT product_sk, link_count, neighbour FROM reached JOIN links USING (member)
)
SELECT product_sk, min(member) AS group_id, count(*) AS group_size, link_count
FROM reached
GROUP BY ALL
