WITH records AS (
    SELECT file_id, map_from_entries(list((column_name, value))) AS field
    FROM $upload_values
    GROUP BY file_id, record_no
)
SELECT file_id,
       try_cast(regexp_extract(field['customerid'], '^ *([-+]?\d+) *\z', 1) AS BIGINT) AS customerid,
       try_cast(regexp_extract(field['productid'], '^ *([-+]?\d+) *\z', 1) AS BIGINT) AS productid,
       if(isfinite(units), units, NULL) AS quantity,
       field['price'] AS price, field['transactiondate'] AS transactiondate, field['paymentmethod'] AS paymentmethod,
       field['storelocation'] AS storelocation, field['productcategory'] AS productcategory,
       field['discountapplied'] AS discountapplied, field['totalamount'] AS totalamount
FROM (SELECT *, try_cast(regexp_extract(field['quantity'], '^ *([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?) *\z', 1)
                         AS DOUBLE) AS units
      FROM records)
