SELECT seq, id,
    try_cast((epoch_us(received_at) - created_at::HUGEINT * 1000000) // 1000000 AS BIGINT)
        AS lag_seconds
FROM {{valid_records}}
