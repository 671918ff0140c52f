SELECT ['day_type', 'day', 'total'][1 + grouping(day) + grouping(kind)] AS grain,
    coalesce(day, 'all') AS event_day, coalesce(kind, 'all') AS msg_type, count(*) AS messages,
    count(*) FILTER (bounced) AS bounced_messages, count(DISTINCT nullif(src, '')) AS senders,
    coalesce(sum(msg_value), 0)::DECIMAL(38, 0) AS total_value,
    (coalesce(sum(fwd_fee), 0) + coalesce(sum(ihr_fee), 0) + coalesce(sum(import_fee), 0))
        ::DECIMAL(38, 0) AS total_fees
FROM (
    SELECT *, epoch_ms(created_at * 1000)::DATE::VARCHAR AS day, coalesce(msg_type, 'unknown') AS kind
    FROM chain_messages WHERE created_at IS NOT NULL
) GROUP BY ROLLUP (day, kind)
