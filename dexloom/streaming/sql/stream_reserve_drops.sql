SELECT id, pool, earlier.id AS previous_id, created_at,
    reserve0::DOUBLE / earlier.reserve0::DOUBLE AS left0,
    reserve1::DOUBLE / earlier.reserve1::DOUBLE AS left1
FROM (
    SELECT *, lag(sync) OVER (PARTITION BY pool ORDER BY place) AS earlier
    FROM {{placed_syncs}} AS sync WHERE reserve0 IS NOT NULL AND reserve1 IS NOT NULL
)
WHERE earlier.reserve0 > 0 AND 2 * reserve0::HUGEINT < earlier.reserve0::HUGEINT
    AND earlier.reserve1 > 0 AND 2 * reserve1::HUGEINT < earlier.reserve1::HUGEINT
