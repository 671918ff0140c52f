-- Over the pools `held` and the prices `published` at each build, and the token table `known`:
-- the value of both slots of every pool.
WITH slots AS (
    SELECT build, id, unnest([0, 1]) AS slot, unnest([token0, token1]) AS token,
        unnest([reserve0, reserve1])::DOUBLE AS amount
    FROM held WHERE token0 IN (SELECT id FROM known) AND token1 IN (SELECT id FROM known)
), newest AS (
    SELECT build, address AS token, price::VARCHAR::DOUBLE AS price FROM published
    QUALIFY build_time = max(build_time) OVER (PARTITION BY build, address)
), valued AS (
    SELECT build, slots.id, token, max(amount / pow(10, decimals)) AS whole,
        max(round_even(amount * price / pow(10, decimals), 0)) AS priced
    FROM slots JOIN known ON known.id = token LEFT JOIN newest USING (build, token)
    GROUP BY build, slots.id, slot, token
)
SELECT build, id, token, bool_or(token = {{NATIVE}}) OVER pool AS in_native_pool,
    if(bool_or(token = {{NATIVE}}) OVER pool, max(whole) FILTER (token = {{NATIVE}}) OVER pool, priced)
        AS tvl_native
FROM valued WINDOW pool AS (PARTITION BY build, id)
