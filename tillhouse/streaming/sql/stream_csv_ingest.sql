WITH lines AS $ingest_csv
SELECT file_id, file_name, status, count(loaded.file_id) AS rows_loaded,
       sum(total_amount)::DECIMAL(28,2) AS loaded_revenue
FROM $ingest_file_check LEFT JOIN $cleaned_lines loaded USING (file_id)
GROUP BY ALL
