SELECT file_id, column_no, text AS raw_name, column_name,
       count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM $upload_fields JOIN csv_files USING (file_id)
WHERE record_no = 1 AND well_quoted AND suffix(file_name, '.csv')
