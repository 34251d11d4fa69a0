SELECT top_category, count(*) AS customers_count, sum(top_category_spend)::DECIMAL(28,2) AS total_revenue,
       round((sum(pct_of_spend) * 1000)::HUGEINT // nullif(count(pct_of_spend), 0) * 0.001, 2)::DECIMAL(28,2)
           AS avg_share_of_wallet,
       round(sum(total_txn) * 1000 // count(*) * 0.001, 2)::DECIMAL(28,2) AS avg_txn_per_cust
FROM $customer_top_category
GROUP BY ALL
