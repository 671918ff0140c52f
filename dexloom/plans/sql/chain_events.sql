SELECT id, try_cast(j ->> '$.function_id' AS BIGINT) AS function_id, created_at, name AS event_name,
    event_data
FROM {{accepted_events}} JOIN {{strip_envelope}} USING (id)
