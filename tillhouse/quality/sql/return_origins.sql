WITH sales AS (
    SELECT *, coalesce(
        if(coalesce(discount_percent, 0) BETWEEN 0 AND 100,
           round(unit_price::DECIMAL(28,2) * (100 - coalesce(discount_percent, 0))::DECIMAL(5,2) * 0.01, 2), NULL),
        abs(round((total_amount::DECIMAL(28,2) * 1000)::HUGEINT // nullif(quantity, 0) * 0.001, 2))
    )::DECIMAL(18,2) AS net_price
    FROM $clean_sales
), purchases AS (
    SELECT customer_id, product_id, transaction_timestamp AS bought_at, max(net_price) AS price_paid
    FROM sales
    WHERE quantity > 0 AND transaction_timestamp IS NOT NULL AND customer_id <> 6000000001
    GROUP BY ALL
)
SELECT r.customer_id, r.product_id, r.transaction_timestamp, r.quantity, r.net_price AS price_refunded,
       p.bought_at, p.price_paid,
       CASE WHEN nullif(r.customer_id, 6000000001) IS NULL OR r.product_id IS NULL OR r.transaction_timestamp IS NULL
                THEN 'untraceable'
            WHEN p.bought_at IS NULL THEN 'never_bought'
            WHEN r.net_price > p.price_paid THEN 'above_price_paid'
            WHEN r.net_price <= p.price_paid THEN 'matched'
            ELSE 'price_unknown' END AS verdict
FROM (FROM sales WHERE quantity < 0) r
ASOF LEFT JOIN purchases p
    ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND r.transaction_timestamp >= p.bought_at
