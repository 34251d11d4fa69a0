-- The raw history and the feed together.
FROM main.transactions_raw UNION ALL FROM $feed_sale_lines
