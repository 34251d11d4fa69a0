SELECT store_sk, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS line_count,
       sum(total_amount)::DECIMAL(28,2) AS revenue
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start
      FROM $feed_fact
      WHERE store_sk IS NOT NULL AND transaction_timestamp BETWEEN received_at - INTERVAL 24 HOUR AND received_at)
GROUP BY ALL
