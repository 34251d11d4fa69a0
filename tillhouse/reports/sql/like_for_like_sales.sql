WITH store_months AS (
    SELECT canonical_store_id AS store_sk, sale_year, sale_month, coalesce(sum(total_amount), 0) AS takings,
           min(day(sale_date)) <= 10 AND bool_or(day(sale_date) BETWEEN 11 AND 20) AND max(day(sale_date)) > 20 AS traded
    FROM $canonical_sales
    GROUP BY ALL
), months AS (
    SELECT now.sale_year, now.sale_month, count(*) FILTER (now.traded) AS trading_stores,
           sum(now.takings)::DECIMAL(28,2) AS revenue,
           count(past.store_sk) AS comparable_stores,
           (sum(now.takings) FILTER (past.store_sk IS NOT NULL))::DECIMAL(28,2) AS comparable_revenue,
           sum(past.takings)::DECIMAL(28,2) AS previous_year_revenue
    FROM store_months now
    LEFT JOIN store_months past
        ON past.store_sk = now.store_sk AND past.sale_month = now.sale_month AND past.sale_year = now.sale_year - 1
        AND past.traded AND now.traded
    GROUP BY ALL
)
SELECT *, round(((comparable_revenue - previous_year_revenue) * 10000000)::HUGEINT
                // if(previous_year_revenue > 0, previous_year_revenue * 100, NULL)::HUGEINT * 0.001, 2)
              ::DECIMAL(28,2) AS growth_percent
FROM months
