WITH transactions_raw AS $export_as_text
FROM $stg_sales
