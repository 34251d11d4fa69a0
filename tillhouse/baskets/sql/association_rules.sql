WITH sets AS $frequent_itemsets,
candidates AS (
    SELECT array_to_string([other FOR other IN members IF other <> consequent], ',') AS antecedent, consequent,
           basket_count
    FROM (SELECT basket_count, split(itemset, ',') AS members, unnest(members) AS consequent FROM sets)
)
SELECT candidates.*, candidates.basket_count / given.basket_count AS confidence, confidence / implied.support AS lift
FROM candidates JOIN sets given ON given.itemset = antecedent JOIN sets implied ON implied.itemset = consequent
WHERE candidates.basket_count * 5 >= given.basket_count
