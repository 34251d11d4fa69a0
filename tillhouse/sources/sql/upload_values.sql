-- One row per record and header column of each accepted upload, with its value or null.
WITH fields AS $upload_fields
SELECT file_id, record_no, header.column_name,
       if(fields.text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                          '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, fields.text) AS value
FROM (SELECT file_id, unnest(range(2, record_count + 2)) AS record_no FROM $ingest_file_check WHERE status = 'ok')
JOIN (SELECT file_id, column_no, column_name FROM fields WHERE record_no = 1) header USING (file_id)
LEFT JOIN fields USING (file_id, record_no, column_no)
