SELECT * EXCLUDE (received_at) FROM $feed_fact
UNION ALL
SELECT NULL, * FROM $fact_sales
