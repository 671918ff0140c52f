SELECT seq, id, msg_type AS msg_type_name, created_at FROM {{valid_records}}
WHERE msg_type = 'ExtOut'
