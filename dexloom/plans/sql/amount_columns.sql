SELECT id,
    try_cast(regexp_extract(t -> '$.spentAmount', digits, 1) AS DECIMAL(38, 0)) AS src_amount,
    try_cast(regexp_extract(t -> '$.receiveAmount', digits, 1) AS DECIMAL(38, 0)) AS dst_amount,
    try_cast(regexp_extract(t -> '$.lp_supply', digits, 1) AS DECIMAL(38, 0)) AS lp_supply
FROM (SELECT *, '^"([0-9]{1,38})"$' AS digits FROM {{checked_payloads}} WHERE outcome = 'event')
