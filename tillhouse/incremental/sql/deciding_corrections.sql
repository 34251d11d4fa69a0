-- The latest amendment or void of each message.
SELECT DISTINCT ON (message_id) *
FROM feed_corrections
WHERE change_kind IN ('amend', 'void')
ORDER BY message_id, corrected_at DESC NULLS LAST, correction_id DESC
