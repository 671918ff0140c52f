SELECT
    seq,
    try_cast(if(created_lt LIKE '-%', -1, 1) * try_cast('0x' || regexp_extract(created_lt, digits, 1)
        AS UBIGINT)::HUGEINT AS BIGINT) AS created_lt,
    try_cast(if(value LIKE '-%', -1, 1) * try_cast('0x' || regexp_extract(value, digits, 1)
        AS UBIGINT)::HUGEINT AS BIGINT) AS value,
    try_cast(if(fwd_fee LIKE '-%', -1, 1) * try_cast('0x' || regexp_extract(fwd_fee, digits, 1)
        AS UBIGINT)::HUGEINT AS BIGINT) AS fwd_fee,
    try_cast(if(ihr_fee LIKE '-%', -1, 1) * try_cast('0x' || regexp_extract(ihr_fee, digits, 1)
        AS UBIGINT)::HUGEINT AS BIGINT) AS ihr_fee,
    try_cast(if(import_fee LIKE '-%', -1, 1) * try_cast('0x' || regexp_extract(import_fee, digits, 1)
        AS UBIGINT)::HUGEINT AS BIGINT) AS import_fee
FROM (SELECT *, '^-?(?:0[xX])?0*([0-9a-fA-F]+)$' AS digits FROM {{queue_json_source}})
