WITH used AS (
    SELECT name, t, count(*) OVER (PARTITION BY name) AS event_payloads FROM {{checked_payloads}}
    WHERE outcome = 'event' AND json_type(j, '$.name') = 'VARCHAR' AND json_type(t) = 'OBJECT'
)
SELECT name AS event_name, field.key AS field_name, CASE
    WHEN field.type = 'VARCHAR' THEN 'string'
    WHEN field.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(field.type)
    ELSE 'number' END AS json_type, count(*) AS payloads, event_payloads
FROM used, json_each(t) AS field GROUP BY ALL
