SELECT md5(customer_id::VARCHAR) AS customer_sk, customer_id,
       min(parsed_ts) AS first_seen_at, max(parsed_ts) AS last_seen_at, 'TBD' AS customer_segment,
       count(*) FILTER (parsed_ts > TIMESTAMP '2024-10-03') > 0 AS is_active
FROM $clean_sales
GROUP BY customer_id
