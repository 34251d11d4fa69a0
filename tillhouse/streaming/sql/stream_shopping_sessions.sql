WITH pauses AS (
    SELECT *, transaction_timestamp
              - lag(transaction_timestamp) OVER (PARTITION BY customer_sk ORDER BY transaction_timestamp) AS pause
    FROM $feed_fact
    WHERE customer_sk IS NOT NULL AND transaction_timestamp IS NOT NULL
), trips AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_sk ORDER BY transaction_timestamp) AS trip
    FROM pauses
)
SELECT customer_sk, min(transaction_timestamp) AS session_start, max(transaction_timestamp) AS session_end,
       count(*) AS line_count, count(DISTINCT product_sk) AS product_count, product_count > 1 AS is_multi_item,
       sum(total_amount)::DECIMAL(28,2) AS revenue
FROM trips
GROUP BY customer_sk, trip
