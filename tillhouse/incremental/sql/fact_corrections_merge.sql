WITH transactions_feed AS $corrected_feed
SELECT message_id, correction_id, fact.* EXCLUDE (message_id, received_at)
FROM $feed_fact fact LEFT JOIN $deciding_corrections USING (message_id)
