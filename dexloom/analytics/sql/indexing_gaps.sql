SELECT created_at AS gap_start, lead(created_at) OVER (ORDER BY created_at) AS gap_end,
    gap_end - gap_start AS gap_seconds,
    (sum(count(*)) OVER (ORDER BY created_at))::BIGINT AS messages_before
FROM chain_messages WHERE created_at IS NOT NULL GROUP BY created_at
QUALIFY gap_seconds > 600
