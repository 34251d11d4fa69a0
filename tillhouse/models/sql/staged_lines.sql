-- The relation `lines`, staged. Its other columns pass through.
WITH numbers AS (SELECT * FROM $repaired_texts WHERE isfinite(number))
SELECT l.* EXCLUDE (price, totalamount, discountapplied)
           REPLACE (try_cast(l.quantity AS INTEGER) AS quantity)
           RENAME (customerid AS customer_id, productid AS product_id, paymentmethod AS payment_method,
                   productcategory AS product_category, storelocation AS store_location,
                   transactiondate AS transaction_timestamp),
       p.number AS unit_price, t.number AS total_amount, d.number AS discount_percent
FROM lines l
LEFT JOIN numbers p ON p.text = l.price AND NOT p.is_percent
LEFT JOIN numbers t ON t.text = l.totalamount AND NOT t.is_percent
LEFT JOIN numbers d ON d.text = l.discountapplied AND d.is_percent
