FROM chain_messages
WHERE msg_type = 'Internal' AND msg_value > 0 AND bounced IS NOT TRUE
    AND src <> dst AND '' NOT IN (src, dst)
