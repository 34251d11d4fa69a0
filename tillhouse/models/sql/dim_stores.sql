WITH stores AS (
    SELECT trim(store_location, ' ') AS storelocation, count(*) AS sale_rows,
           min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
    FROM $clean_sales
    GROUP BY ALL
)
SELECT store_id, storelocation AS store_location, address, upper(state_code) AS state_code, zipcode,
       sale_rows, first_sale_date, last_sale_date
FROM stores
JOIN (WITH transactions_raw AS (FROM stores) FROM $clean_stores) ON raw_store_location = storelocation
