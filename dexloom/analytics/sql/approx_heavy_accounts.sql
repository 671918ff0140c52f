SELECT *, (sum(messages) OVER (PARTITION BY event_day))::BIGINT AS day_messages FROM (
    SELECT epoch_ms(created_at * 1000)::DATE AS event_day, src AS account, count(*) AS messages
    FROM chain_messages WHERE created_at IS NOT NULL AND src <> '' GROUP BY ALL
) QUALIFY messages * 100 >= day_messages
