SELECT message_id,
       CASE WHEN transaction_timestamp IS NULL THEN 'undated' WHEN received_at < transaction_timestamp THEN 'early'
            WHEN received_at > transaction_timestamp + INTERVAL 24 HOUR THEN 'late' END AS status,
       received_at, transaction_timestamp,
       date_diff('second', transaction_timestamp, date_trunc('second', received_at)) AS delay_seconds,
       store_sk, total_amount
FROM $feed_fact
WHERE status IS NOT NULL
