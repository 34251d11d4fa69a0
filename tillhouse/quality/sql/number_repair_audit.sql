WITH lines AS (FROM transactions_raw),
cells AS (
    SELECT unnest(['price', 'totalamount', 'discountapplied']) AS column_name,
           unnest([price, totalamount, discountapplied]) AS text, unnest([false, false, true]) AS is_percent
    FROM lines
)
SELECT column_name,
       CASE WHEN text IS NULL THEN 'missing' WHEN step IS NULL THEN 'unreadable' WHEN isinf(number) THEN 'overflow'
            ELSE ['as_is', 'mended', 'stripped'][step] END AS outcome,
       count(*) AS row_count, count(DISTINCT text) AS distinct_texts, min(text) AS example
FROM cells LEFT JOIN $repaired_texts USING (text, is_percent)
GROUP BY ALL
