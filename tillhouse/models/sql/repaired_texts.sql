-- Each distinct amount text of the relation `lines`, with the repair step that reads it and the number it gives.
WITH texts AS (
    SELECT price AS text, false AS is_percent FROM lines
    UNION SELECT totalamount, false FROM lines
    UNION SELECT discountapplied, true FROM lines
), attempts AS (
    SELECT text, is_percent, unnest([1, 2, 3]) AS step,
           unnest([text,
                   if(is_percent, regexp_replace(text, '(\d)-(\d+)%?\z', '\1e-\2'),
                                  regexp_replace(text, '(\d)-(\d+)\z', '\1e-\2')),
                   array_to_string(regexp_extract_all(text, '[-+.eE\d]'), '')]) AS attempt
    FROM texts
)
SELECT text, is_percent, min(step) AS step,
       coalesce(try_cast(arg_min(attempt, step) AS DOUBLE), 'inf'::DOUBLE) AS number
FROM attempts
WHERE regexp_full_match(attempt, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
GROUP BY ALL
