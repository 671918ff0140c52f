SELECT id, created_at, t ->> '$.sender' AS sender, t ->> '$.recipient' AS recipient,
    t ->> '$.spentTokenRoot' AS src_token, (t ->> '$.spentAmount')::DECIMAL(38, 0) AS src_amount,
    t ->> '$.receiveTokenRoot' AS dst_token, (t ->> '$.receiveAmount')::DECIMAL(38, 0) AS dst_amount,
    (t ->> '$.fees[0].pool_fee')::DECIMAL(38, 0) AS pool_fee,
    (t ->> '$.fees[0].beneficiary_fee')::DECIMAL(38, 0) AS beneficiary_fee,
    t ->> '$.fees[0].beneficiary' AS beneficiary
FROM {{accepted_events}} WHERE name = 'Exchange'
