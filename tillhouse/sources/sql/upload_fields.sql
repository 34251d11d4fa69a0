-- Every field of every upload, found as a field with the separator after it. Record 1 is the header.
WITH texts AS (
    SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text FROM csv_files
), tokenised AS (
    SELECT file_id, text, regexp_extract_all(text, '("([^"]|"")*"|[^",\r\n][^,\r\n]*)?[,\r\n]') AS tokens FROM texts
), tokens AS (
    SELECT file_id, well_quoted, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT *, array_to_string(tokens, '') = text AS well_quoted FROM tokenised)
), kept AS (
    SELECT *, left(token, -1) AS field,
           NOT suffix(lag(token, 1, '') OVER (PARTITION BY file_id ORDER BY place), ',') AS starts_record
    FROM tokens
    QUALIFY NOT (well_quoted AND starts_record AND token IN (chr(10), chr(13)))
), numbered AS (
    SELECT *, count(*) FILTER (starts_record) OVER (PARTITION BY file_id ORDER BY place) AS record_no FROM kept
)
SELECT file_id, well_quoted, record_no,
       row_number() OVER (PARTITION BY file_id, record_no ORDER BY place)::INT AS column_no,
       if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field) AS text,
       if(record_no = 1,
          coalesce(nullif(array_to_string(regexp_extract_all(lower(text), '[a-z0-9]+'), '_'), ''), 'col'),
          NULL) AS column_name
FROM numbered
