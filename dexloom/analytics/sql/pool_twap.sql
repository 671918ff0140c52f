WITH rates AS (
    SELECT pool, reserve1::DOUBLE / reserve0::DOUBLE AS rate, created_at,
        lead(created_at) OVER (PARTITION BY pool ORDER BY place) AS replaced_at
    FROM {{placed_syncs}} WHERE reserve0 > 0 AND reserve1 > 0
), held AS (
    SELECT *, least(replaced_at, day + 86400) - greatest(created_at, day) AS seconds
    FROM (SELECT *, unnest(range({{PERIOD_START}}, {{BUILD_TIME}}, 86400)) AS day FROM rates)
)
SELECT pool, epoch_ms(day * 1000)::DATE AS event_day, sum(seconds)::BIGINT AS covered_seconds,
    sum(rate * seconds) / sum(seconds) AS twap
FROM held WHERE seconds > 0 GROUP BY ALL
