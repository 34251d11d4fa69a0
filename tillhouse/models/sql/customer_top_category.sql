SELECT DISTINCT ON (customer_sk)
       customer_sk, product_category AS top_category, total_spent AS top_category_spend, pct_of_spend, total_txn
FROM $customer_category_pref
ORDER BY customer_sk, total_spent DESC NULLS FIRST, product_category
