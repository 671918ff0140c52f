SELECT call_id, address, fetched_at, t ->> 'address' AS id, t ->> 'standard' AS standard,
    t ->> 'symbol' AS symbol, t ->> 'name' AS token_name,
    try_cast(t ->> 'decimals' AS BIGINT) AS decimals,
    try_cast(t ->> 'createdAt' AS BIGINT) AS created_at, t ->> 'rootOwner' AS root_owner,
    try_cast(t ->> 'totalSupply' AS DECIMAL(38, 0)) AS total_supply
FROM (SELECT *, if(json_valid(body), body, NULL) -> '$.ft.token' AS t FROM token_lookup)
WHERE json_type(t, 'address') = 'VARCHAR'
    AND json_type(t, 'standard') IN ('VARCHAR', 'NULL')
    AND json_type(t, 'symbol') IN ('VARCHAR', 'NULL')
    AND json_type(t, 'name') IN ('VARCHAR', 'NULL')
    AND json_type(t, 'rootOwner') IN ('VARCHAR', 'NULL')
    AND json_type(t, 'decimals') LIKE if(decimals IS NULL, 'NULL', '%BIGINT')
    AND json_type(t, 'createdAt') LIKE if(created_at IS NULL, 'NULL', '%BIGINT')
    AND (json_type(t, 'totalSupply') = 'NULL'
        OR regexp_full_match(t -> 'totalSupply', '"[0-9]{1,38}"'))
