WITH fields AS (
    SELECT seq, unnest(['created_at', 'created_lt', 'id', 'src', 'dst', 'msg_type_name', 'value',
        'fwd_fee', 'ihr_fee', 'import_fee', 'bounce', 'bounced']) AS field,
        m, to_json(typed) AS typed, to_json(numbers) AS numbers
    FROM {{message_envelopes}}
    JOIN {{queue_json_source}} AS typed USING (seq)
    JOIN {{hex_columns}} AS numbers USING (seq)
), defects AS (
    SELECT seq, CASE
        WHEN bool_or(json_type(m, field) IS NULL) THEN 'missing_key'
        WHEN bool_or(field = 'id' AND json_type(m, field) = 'NULL') THEN 'null_id'
        WHEN bool_or(json_type(m, field) <> 'NULL' AND json_type(typed, field) = 'NULL')
            THEN 'bad_type'
        WHEN bool_or(json_type(m, field) <> 'NULL' AND json_type(numbers, field) = 'NULL')
            THEN 'bad_hex'
        END AS defect
    FROM fields GROUP BY seq
)
SELECT seq, CASE
    WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN json_type(m) IS DISTINCT FROM 'OBJECT' THEN 'no_envelope'
    ELSE defect END AS reason, body
FROM {{message_envelopes}} LEFT JOIN defects USING (seq)
WHERE reason IS NOT NULL
