WITH sides AS (
    SELECT id, created_at, unnest(['src', 'dst']) AS side, unnest([src_token, dst_token]) AS token,
        unnest([src_amount, dst_amount])::DOUBLE AS amount
    FROM exchange_event
), options AS (
    SELECT id, side || '_native' AS basis, amount / 1e9 AS value_native, NULL AS micros
    FROM sides WHERE token = {{NATIVE}} AND amount IS NOT NULL
    UNION ALL
    SELECT sides.id, side || '_price', amount * price / pow(10, decimals), micros
    FROM sides JOIN tokens_info ON tokens_info.id = token
    JOIN {{usable_prices}} ON address = token AND micros <= sides.created_at * 1000000
    WHERE amount IS NOT NULL AND decimals IS NOT NULL
    UNION ALL
    SELECT id, 'none', NULL, NULL FROM exchange_event
)
SELECT id, basis, value_native, make_timestamp(micros) AS price_time FROM options
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY
    list_position(['src_native', 'dst_native', 'src_price', 'dst_price', 'none'], basis), micros DESC)
