WITH transactions_raw AS $ingest_csv
FROM $mart_sales_kpis
