WITH shaped AS (
    SELECT *, if(json_type(j, '$.left') <> 'NULL', 'left_right', 'roots') AS shape
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS j FROM pool_lookup)
), picked AS (
    SELECT address, call_id, shape, j -> '$.lp._address' AS lp,
        if(shape = 'roots', coalesce(j -> '$.roots[0]._address', j -> '$.roots[0]'),
            j -> '$.left._address') AS token0,
        if(shape = 'roots', coalesce(j -> '$.roots[1]._address', j -> '$.roots[1]'),
            j -> '$.right._address') AS token1
    FROM shaped
)
SELECT address AS id, p.token0 ->> '$' AS token0, p.token1 ->> '$' AS token1, p.lp ->> '$' AS lp,
    shape, call_id
FROM picked AS p
WHERE json_type(p.token0) = 'VARCHAR' AND json_type(p.token1) = 'VARCHAR'
    AND json_type(p.lp) = 'VARCHAR'
QUALIFY call_id = min(call_id) OVER (PARTITION BY address)
