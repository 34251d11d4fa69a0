WITH sales AS $clean_sales,
donors AS (
    SELECT product_id, parsed_ts AS price_seen_at, min(unit_price) AS filled_price
    FROM sales
    WHERE unit_price IS NOT NULL AND parsed_ts IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, lost.product_id, transaction_timestamp, filled_price, price_seen_at
FROM (FROM sales WHERE unit_price IS NULL) lost
ASOF LEFT JOIN donors ON lost.product_id = donors.product_id AND transaction_timestamp >= price_seen_at
