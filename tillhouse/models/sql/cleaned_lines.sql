-- The relation `lines`, staged and cleaned. Its other columns pass through.
WITH staged AS $staged_lines,
titles AS (
    SELECT label, array_to_string([upper(run[1]) || lower(run[2:])
                                   FOR run IN regexp_extract_all(label, '[\pL\pN]+|[^\pL\pN]+')], '') AS title
    FROM (SELECT payment_method AS label FROM staged UNION SELECT product_category FROM staged)
), timed AS (
    SELECT *, try_strptime(regexp_extract(transaction_timestamp, '^ *(\d\d?/\d\d?/\d{4} \d\d?:\d\d?)(\D|\z)', 1),
                           '%m/%d/%Y %H:%M') AS read_time,
           if(year(read_time) > 0, read_time, NULL) AS parsed_ts
    FROM staged
)
SELECT s.* EXCLUDE (read_time) REPLACE (
           try_cast(unit_price::VARCHAR AS DECIMAL(18,2)) AS unit_price,
           try_cast(total_amount::VARCHAR AS DECIMAL(18,2)) AS total_amount,
           try_cast(discount_percent::VARCHAR AS DECIMAL(18,2)) AS discount_percent,
           payment.title AS payment_method, category.title AS product_category, parsed_ts AS transaction_timestamp),
       parsed_ts::DATE AS sale_date, strftime(parsed_ts, '%H:%M:%S') AS sale_time,
       year(parsed_ts)::INT AS sale_year, month(parsed_ts)::INT AS sale_month, week(parsed_ts)::INT AS sale_week
FROM timed s
LEFT JOIN titles payment ON payment.label = s.payment_method
LEFT JOIN titles category ON category.label = s.product_category
