WITH endings AS (
    SELECT storelocation AS place, right(place, 9) AS ending,
           regexp_full_match(ending, '[[:space:]][[:alpha:]]{2}[[:space:]]\d{5}') AS has_state
    FROM transactions_raw
    WHERE place IS NOT NULL
)
SELECT md5(trim(place, ' ')) AS store_id, place AS raw_store_location,
       nullif(trim(if(has_state, left(place, -9), place), ' ,.'), '') AS address,
       if(has_state, ending[2:3], NULL) AS state_code,
       if(regexp_full_match(right(place, 5), '\d{5}'), right(place, 5), NULL) AS zipcode
FROM endings
