SELECT * EXCLUDE (seq, received_at) FROM {{valid_records}}
QUALIFY seq = min(seq) OVER (PARTITION BY id)
