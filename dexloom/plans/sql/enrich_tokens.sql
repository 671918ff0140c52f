WITH wanted AS (
    SELECT unnest([src_token, dst_token]) FROM {{exchange_events}}
    EXCEPT SELECT id FROM tokens_info
), taken AS (
    SELECT * FROM {{usable_token_answers}} WHERE address IN (FROM wanted)
    QUALIFY call_id = min(call_id) OVER (PARTITION BY address)
)
SELECT * EXCLUDE (call_id, address, fetched_at) FROM taken
QUALIFY call_id = min(call_id) OVER (PARTITION BY id)
