WITH sold AS (
    SELECT *, (coalesce(total_amount, 0) * 100)::HUGEINT AS cents,
           CASE WHEN quantity < 0 THEN 'return'
                WHEN quantity > 0 AND product_id IS NOT NULL AND total_amount IS NOT NULL THEN 'article'
                ELSE 'unattributed' END AS kind
    FROM (WITH lines AS (FROM transactions_raw) FROM $keyed_lines)
    WHERE sale_year IS NOT NULL
), parts AS (
    SELECT [product_category] AS category, kind, if(kind = 'article', product_id, 0) AS article, sale_year,
           sum(quantity) AS units, sum(cents) AS cents
    FROM sold
    GROUP BY ALL
), compared AS (
    SELECT category[1] AS product_category, kind, sale_year, past.cents AS was, now.cents AS became,
           coalesce(became, 0) - coalesce(was, 0) AS change,
           if(kind = 'article', round((now.units - past.units) * past.cents * 10 // past.units * 0.1)::HUGEINT, NULL)
               AS volume
    FROM parts now
    FULL JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM parts) past USING (category, kind, article, sale_year)
)
SELECT product_category, sale_year,
       (coalesce(sum(was), 0) * 0.01)::DECIMAL(28,2) AS previous_revenue,
       (coalesce(sum(volume), 0) * 0.01)::DECIMAL(28,2) AS volume_effect,
       (coalesce(sum(change - volume), 0) * 0.01)::DECIMAL(28,2) AS price_effect,
       (coalesce(sum(change) FILTER (kind = 'article' AND was IS NULL), 0) * 0.01)::DECIMAL(28,2) AS new_articles,
       (coalesce(sum(change) FILTER (kind = 'article' AND became IS NULL), 0) * 0.01)::DECIMAL(28,2) AS dropped_articles,
       (coalesce(sum(change) FILTER (kind = 'return'), 0) * 0.01)::DECIMAL(28,2) AS returns_effect,
       (coalesce(sum(change) FILTER (kind = 'unattributed'), 0) * 0.01)::DECIMAL(28,2) AS unattributed_effect,
       (coalesce(sum(became), 0) * 0.01)::DECIMAL(28,2) AS revenue
FROM compared
WHERE sale_year IN (SELECT sale_year FROM sold)
GROUP BY product_category, sale_year
