WITH shapes AS (
    SELECT file_id, bool_and(well_quoted) AS well_quoted, count(column_name) AS width, max(column_no) AS widest,
           list_distinct(list(column_name)) AS names, max(record_no) - 1 AS records
    FROM $upload_fields
    GROUP BY ALL
)
SELECT file_id, file_name,
       CASE WHEN NOT suffix(file_name, '.csv') THEN 'bad_suffix'
            WHEN width IS NULL THEN 'empty'
            WHEN NOT well_quoted THEN 'bad_quoting'
            WHEN len(names) < width THEN 'name_collision'
            WHEN NOT list_has_all(names, ['customerid', 'productid', 'quantity', 'price', 'transactiondate',
                                          'paymentmethod', 'storelocation', 'productcategory', 'discountapplied',
                                          'totalamount']) THEN 'missing_column'
            WHEN widest > width THEN 'long_record'
            ELSE 'ok' END AS status,
       if(status = 'ok', records, NULL) AS record_count
FROM csv_files LEFT JOIN shapes USING (file_id)
