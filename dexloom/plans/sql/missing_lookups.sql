SELECT 'payload' AS service, id AS key FROM {{attach_payloads}} WHERE status IS NULL
UNION
SELECT 'token', token FROM (SELECT unnest([src_token, dst_token]) AS token FROM {{exchange_events}})
WHERE token IS NOT NULL
    AND token NOT IN (SELECT id FROM tokens_info UNION SELECT address FROM {{usable_token_answers}})
UNION
SELECT 'pool', src FROM {{valid_records}} JOIN {{sync_events}} USING (id)
WHERE msg_type = 'ExtOut' AND src IS NOT NULL
    AND src NOT IN (SELECT id FROM dex_pair UNION SELECT id FROM {{pool_roots}})
