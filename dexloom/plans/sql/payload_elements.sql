SELECT id,
    if(json_type(t, '$.fees') = 'ARRAY', json_array_length(t, '$.fees'), NULL)::INT AS fees,
    if(json_type(t, '$.reserves') = 'ARRAY', json_array_length(t, '$.reserves'), NULL)::INT
        AS reserves,
    if(json_type(t, '$.reserves[0]') = 'VARCHAR', t ->> '$.reserves[0]', NULL) AS reserve0,
    if(json_type(t, '$.reserves[1]') = 'VARCHAR', t ->> '$.reserves[1]', NULL) AS reserve1
FROM {{checked_payloads}} WHERE outcome = 'event'
