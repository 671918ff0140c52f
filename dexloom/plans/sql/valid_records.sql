SELECT seq, received_at, id, src, dst, created_at, n.created_lt, n.fwd_fee, n.ihr_fee, n.import_fee,
    bounce, bounced, n.value AS msg_value, msg_type_name AS msg_type
FROM message_feed JOIN {{queue_json_source}} USING (seq) JOIN {{hex_columns}} AS n USING (seq)
WHERE seq NOT IN (SELECT seq FROM {{feed_rejects}})
