-- Each distinct payload with its body as JSON (j), its outcome, and an event's first defect.
WITH parsed AS (
    SELECT *, j -> '$.tokens' AS t, j ->> '$.name' AS name, CASE
        WHEN status = 204 THEN 'no_content'
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(j, '$.parsed_type') IS NULL THEN 'missing_type'
        WHEN (j ->> '$.parsed_type') = 'Event' THEN 'event'
        ELSE 'unsupported_type' END AS outcome
    FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS j FROM decoded_payloads)
), required (name, path, pattern, may_be_null) AS (VALUES
    ('Exchange', '$.sender', '(?s).*', true),
    ('Exchange', '$.recipient', '(?s).*', true),
    ('Exchange', '$.spentTokenRoot', '(?s).*', true),
    ('Exchange', '$.receiveTokenRoot', '(?s).*', true),
    ('Exchange', '$.spentAmount', '[0-9]{1,38}', true),
    ('Exchange', '$.receiveAmount', '[0-9]{1,38}', true),
    ('Exchange', '$.fees[0].pool_fee', '[0-9]{1,38}', true),
    ('Exchange', '$.fees[0].beneficiary_fee', '[0-9]{1,38}', true),
    ('Exchange', '$.fees[0].beneficiary', '(?s).*', true),
    ('Sync', '$.reserves[0]', '[0-9]{1,38}', false),
    ('Sync', '$.reserves[1]', '[0-9]{1,38}', false),
    ('Sync', '$.lp_supply', '[0-9]{1,38}', false)
), with_bad_field AS (
    SELECT id FROM parsed JOIN required USING (name)
    WHERE NOT CASE json_type(t, path)
        WHEN 'VARCHAR' THEN regexp_full_match(t ->> path, pattern)
        WHEN 'NULL' THEN may_be_null
        ELSE false END
)
SELECT *, CASE
    WHEN outcome <> 'event' THEN NULL
    WHEN (j -> '$.headers')::VARCHAR IS DISTINCT FROM '{}' THEN 'headers'
    WHEN (json_type(j, '$.name') IN ('VARCHAR', 'NULL') AND (json_type(j, '$.function_id') = 'NULL'
        OR json_type(j, '$.function_id') LIKE '%BIGINT'
            AND try_cast(j ->> '$.function_id' AS BIGINT) IS NOT NULL)) IS NOT TRUE THEN 'envelope'
    WHEN name = 'Exchange' AND json_array_length(t, '$.fees') IS DISTINCT FROM 1 THEN 'fee_count'
    WHEN name = 'Sync' AND coalesce(json_array_length(t, '$.reserves'), 0) < 2 THEN 'reserve_count'
    WHEN id IN (SELECT id FROM with_bad_field) THEN 'bad_field'
    END AS reason
FROM parsed
