-- The dated fact rows that have a store, each with its canonical store.
SELECT fact.*, canonical_store_id
FROM $fact_sales fact JOIN $store_duplicates ON store_id = store_sk
WHERE sale_date IS NOT NULL
