WITH repeated AS (SELECT *, count(*) AS copies FROM transactions_raw GROUP BY ALL HAVING copies > 1),
lines AS (SELECT *, repeated AS raw FROM repeated)
SELECT raw.*, (total_amount::DECIMAL(28,2) * (copies - 1))::DECIMAL(28,2) AS excess_amount
FROM $cleaned_lines
