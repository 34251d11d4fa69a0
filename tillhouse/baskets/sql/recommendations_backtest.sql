WITH lines AS $basket_lines,
training AS (FROM lines WHERE sale_date < DATE '2024-10-01'),
later AS (SELECT DISTINCT basket, product_sk, product_category FROM lines WHERE sale_date >= DATE '2024-10-01'),
reach AS (SELECT product_sk, count(DISTINCT basket) AS baskets FROM training GROUP BY ALL),
lists AS (
    SELECT 'pairs' AS method, one.product_sk, other.product_sk AS listed
    FROM training one JOIN training other ON other.basket = one.basket AND other.product_sk <> one.product_sk
    GROUP BY one.product_sk, other.product_sk
    QUALIFY row_number() OVER (PARTITION BY one.product_sk ORDER BY count(*) DESC, listed) <= 10
    UNION ALL
    SELECT 'popular', tried.product_sk, reach.product_sk
    FROM (SELECT DISTINCT product_sk FROM later) tried JOIN reach ON reach.product_sk <> tried.product_sk
    QUALIFY row_number() OVER (PARTITION BY tried.product_sk ORDER BY baskets DESC, reach.product_sk) <= 10
), trials AS (
    SELECT method, product_category, listed IS NOT NULL AS covered, len(products) - 1 AS targets,
           coalesce(len(list_intersect(listed, products)), 0) AS hits
    FROM (SELECT *, unnest(['pairs', 'popular']) AS method FROM later)
    JOIN (SELECT basket, list(product_sk) AS products FROM later GROUP BY basket HAVING count(*) > 1) USING (basket)
    LEFT JOIN (SELECT method, product_sk, list(listed) AS listed FROM lists GROUP BY ALL) USING (method, product_sk)
)
SELECT method, product_category, count(*) AS trial_count, count(*) FILTER (covered) AS covered_trials,
       count(*) FILTER (hits > 0) AS hit_trials, sum(targets)::BIGINT AS target_count, sum(hits)::BIGINT AS hit_count,
       hit_trials / trial_count AS hit_rate
FROM trials
GROUP BY method, product_category
