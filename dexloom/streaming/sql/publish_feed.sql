-- `published` is equal as JSON, not as text.
SELECT seq, id, created_at,
    ((epoch_us(received_at) - created_at::HUGEINT * 1000000) // 1000000)::BIGINT AS lag_seconds,
    json_object('messages', json_object(
        'created_at', m -> 'created_at', 'created_lt', m -> 'created_lt', 'id', m -> 'id',
        'src', m -> 'src', 'dst', m -> 'dst', 'msg_type_name', m -> 'msg_type_name',
        'value', m -> 'value', 'fwd_fee', m -> 'fwd_fee', 'ihr_fee', m -> 'ihr_fee',
        'import_fee', m -> 'import_fee', 'bounce', m -> 'bounce', 'bounced', m -> 'bounced'
    ))::VARCHAR AS published
FROM {{message_feed_scan}} JOIN {{message_envelopes}} USING (seq)
