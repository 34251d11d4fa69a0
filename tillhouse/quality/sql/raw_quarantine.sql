WITH lines AS (SELECT *, transactions_raw AS raw FROM transactions_raw)
SELECT raw.*,
       concat_ws(',', if(raw.transactiondate IS NOT NULL AND parsed_ts IS NULL, 'bad_date', NULL),
                      if(raw.quantity IS NOT NULL AND quantity IS NULL, 'bad_quantity', NULL),
                      if(raw.price IS NOT NULL AND unit_price IS NULL, 'bad_price', NULL),
                      if(raw.discountapplied IS NOT NULL AND discount_percent IS NULL, 'bad_discount', NULL),
                      if(raw.totalamount IS NOT NULL AND total_amount IS NULL, 'bad_total', NULL)) AS reasons
FROM $cleaned_lines
WHERE reasons <> ''
