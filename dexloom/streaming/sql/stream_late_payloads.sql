SELECT id, if(status IS NULL, 'pending', 'matched') AS match_state, first_seq, created_at, status
FROM {{attach_payloads}}
UNION
SELECT id, 'unrequested', NULL, NULL, status FROM decoded_payloads
WHERE id NOT IN (SELECT id FROM {{decode_queue}})
