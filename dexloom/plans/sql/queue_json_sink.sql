SELECT to_json(routed)::VARCHAR AS value FROM {{decode_queue}} AS routed
