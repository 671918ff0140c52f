WITH ends AS (
    SELECT src AS account, dst AS other, msg_value AS sent, 0 AS got FROM {{transfers}}
    UNION ALL SELECT dst, src, 0, msg_value FROM {{transfers}}
)
SELECT account, count(nullif(sent, 0)) AS transfers_out, count(nullif(got, 0)) AS transfers_in,
    sum(sent)::DECIMAL(38, 0) AS value_out, sum(got)::DECIMAL(38, 0) AS value_in,
    value_in - value_out AS net_value, count(DISTINCT other) AS counterparties
FROM ends GROUP BY account
