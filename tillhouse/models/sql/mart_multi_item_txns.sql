SELECT customer_sk, count(*) AS total_txns, count(*) FILTER (product_count > 1) AS multi_item_txns,
       round(multi_item_txns * 10000 // total_txns * 0.0001, 3)::DECIMAL(4,3) AS pct_multi_item_txns
FROM $txn_items
GROUP BY customer_sk
