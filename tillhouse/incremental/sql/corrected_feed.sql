-- The feed's messages with their final values, less the voided ones.
FROM main.transactions_feed ANTI JOIN $deciding_corrections USING (message_id)
UNION ALL
SELECT sent.* REPLACE (decisions.quantity AS quantity, decisions.price AS price,
                       decisions.discountapplied AS discountapplied, decisions.totalamount AS totalamount)
FROM main.transactions_feed sent JOIN $deciding_corrections decisions USING (message_id)
WHERE change_kind = 'amend'
