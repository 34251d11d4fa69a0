WITH RECURSIVE stores AS (
    SELECT store_id, sale_rows, lower(regexp_replace(store_location, '[^A-Za-z0-9]', '', 'g')) AS text,
           regexp_extract(text, '^\d+') AS house
    FROM $dim_stores
), links AS (
    SELECT one.store_id AS member, other.store_id AS neighbour
    FROM stores one JOIN stores other USING (house)
    WHERE house <> '' AND levenshtein(one.text, other.text) <= 4
), reached AS (
    SELECT store_id, store_id AS member FROM stores
    UNION SELECT store_id, neighbour FROM reached JOIN links USING (member)
)
SELECT reached.store_id, first(member ORDER BY sale_rows DESC, member) AS canonical_store_id,
       count(*) AS group_size, sum(sale_rows)::BIGINT AS group_sale_rows
FROM reached JOIN stores ON stores.store_id = member
GROUP BY reached.store_id
