SELECT epoch_ms(build * 1000) AS build_time, token, count(DISTINCT sender) AS active_traders
FROM (SELECT build, sender, unnest([src_token, dst_token]) AS token FROM {{period_window_swaps}})
WHERE token IS NOT NULL AND sender IS NOT NULL GROUP BY ALL
