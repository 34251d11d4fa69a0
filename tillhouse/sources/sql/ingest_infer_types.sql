SELECT file_id, column_name,
       ['bigint', 'double', 'string'][max(
           CASE WHEN regexp_full_match(value, ' *[-+]?\d+ *') AND try_cast(value AS BIGINT) IS NOT NULL THEN 1
                WHEN value IS NULL OR regexp_full_match(value, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *') THEN 2
                ELSE 3 END)] AS inferred_type,
       count(*) - count(value) AS null_count
FROM $upload_values
GROUP BY ALL
