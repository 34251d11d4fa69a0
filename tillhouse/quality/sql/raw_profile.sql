WITH names AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE transactions_raw)
), counted AS (
    SELECT column_name, value, count(*) AS uses
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(quantity = 0, 0, quantity) AS quantity)
                                           FROM transactions_raw))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(uses), 0)::BIGINT AS row_count,
       coalesce(max(uses) FILTER (value IS NULL), 0) AS null_count, count(value) AS distinct_count,
       coalesce(max(uses) FILTER (value IS NOT NULL), 0) AS top_count,
       if(is_text, coalesce(sum(uses) FILTER (regexp_full_match(value, ' *')), 0), NULL)::BIGINT AS blank_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name, is_text
