WITH days AS (
    SELECT canonical_store_id AS store_sk, sale_date, count(*) AS lines FROM $canonical_sales
    WHERE sale_date < DATE '2025-01-01'
    GROUP BY ALL
), usual AS (
    SELECT d.store_sk, d.sale_date, count(*) AS trading_days, sum(earlier.lines) AS lines,
           (SELECT min(later.sale_date) FROM days later
            WHERE later.store_sk = d.store_sk AND later.sale_date > d.sale_date) AS next_sale
    FROM days d
    JOIN days earlier ON earlier.store_sk = d.store_sk AND earlier.sale_date BETWEEN d.sale_date - 27 AND d.sale_date
    GROUP BY d.store_sk, d.sale_date
)
SELECT store_sk AS canonical_store_id, sale_date + 1 AS first_silent_date,
       coalesce(next_sale, DATE '2025-01-01') - 1 AS last_silent_date,
       (last_silent_date - sale_date)::INT AS silent_days, (lines * silent_days // 28)::BIGINT AS expected_lines,
       pow(1 - trading_days / 29, silent_days) AS chance, next_sale IS NULL AS is_open
FROM usual
WHERE trading_days >= 7 AND chance < 0.001
