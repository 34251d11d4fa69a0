WITH transactions_raw AS $export_as_text
FROM $build_warehouse
