-- The relation `lines` as fact rows. Its other columns and the natural keys pass through.
SELECT * EXCLUDE (parsed_ts, upper_category)
         REPLACE (upper(replace(payment_method, 'ß', 'ss')) AS payment_method, upper_category AS product_category),
       md5(concat(customer_id, '|', product_category, '|', strftime(parsed_ts, '%Y-%m-%d %H:%M:%S+00'))) AS sales_sk,
       md5(customer_id::VARCHAR) AS customer_sk,
       md5(upper_category || '|' || unit_price) AS product_sk,
       md5(trim(store_location, ' ')) AS store_sk
FROM (SELECT *, upper(replace(product_category, 'ß', 'ss')) AS upper_category FROM $cleaned_lines)
