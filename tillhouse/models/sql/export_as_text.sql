-- The typed export as raw sale lines, with its amounts written as text.
SELECT customerid, productid, quantity, price::VARCHAR AS price, transactiondate, paymentmethod, storelocation,
       productcategory, discountapplied___::VARCHAR AS discountapplied, totalamount::VARCHAR AS totalamount
FROM transactions_export
