-- Parquet statistics leave NaN out, so DuckDB may fold away a comparison with it. isnan is safe.
SELECT customerid, productid, quantity, if(isnan(price), NULL, price) AS price,
       transactiondate, paymentmethod, storelocation, productcategory,
       if(isnan(discountapplied___), NULL, discountapplied___) AS discountapplied,
       if(isnan(totalamount), NULL, totalamount) AS totalamount, till__no AS till_no
FROM transactions_export
