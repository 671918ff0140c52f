SELECT NULL::VARCHAR AS record_key,
    json_object('id', id, 'msg_type_name', msg_type_name, 'created_at', created_at)::VARCHAR
        AS record_value,
    id, msg_type_name, created_at
FROM {{decode_queue}}
