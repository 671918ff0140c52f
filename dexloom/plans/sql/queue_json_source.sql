SELECT
    seq,
    if(json_type(m, '$.created_at') LIKE '%BIGINT', try_cast(m ->> '$.created_at' AS BIGINT), NULL) AS created_at,
    if(json_type(m, '$.created_lt') = 'VARCHAR', m ->> '$.created_lt', NULL) AS created_lt,
    if(json_type(m, '$.id') = 'VARCHAR', m ->> '$.id', NULL) AS id,
    if(json_type(m, '$.src') = 'VARCHAR', m ->> '$.src', NULL) AS src,
    if(json_type(m, '$.dst') = 'VARCHAR', m ->> '$.dst', NULL) AS dst,
    if(json_type(m, '$.msg_type_name') = 'VARCHAR', m ->> '$.msg_type_name', NULL) AS msg_type_name,
    if(json_type(m, '$.value') = 'VARCHAR', m ->> '$.value', NULL) AS value,
    if(json_type(m, '$.fwd_fee') = 'VARCHAR', m ->> '$.fwd_fee', NULL) AS fwd_fee,
    if(json_type(m, '$.ihr_fee') = 'VARCHAR', m ->> '$.ihr_fee', NULL) AS ihr_fee,
    if(json_type(m, '$.import_fee') = 'VARCHAR', m ->> '$.import_fee', NULL) AS import_fee,
    if(json_type(m, '$.bounce') = 'BOOLEAN', (m ->> '$.bounce') = 'true', NULL) AS bounce,
    if(json_type(m, '$.bounced') = 'BOOLEAN', (m ->> '$.bounced') = 'true', NULL) AS bounced
FROM {{message_envelopes}}
WHERE json_type(m) = 'OBJECT'
