SELECT epoch_ms(build::BIGINT * 1000) AS build_time, id AS pool, token,
    round(max(tvl_native))::VARCHAR::DECIMAL(38, 0) AS reserve
FROM {{held_sides}} GROUP BY build, id, token
