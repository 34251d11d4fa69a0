-- Each distinct message of the feed as a raw sale line.
SELECT * EXCLUDE (message_id, received_at) FROM (SELECT DISTINCT * FROM transactions_feed)
