WITH openings AS (
    FROM (
        SELECT *, (symbol, token_name, decimals, root_owner, total_supply) AS facts
        FROM {{usable_token_answers}}
    ) QUALIFY facts IS DISTINCT FROM lag(facts) OVER (PARTITION BY address ORDER BY call_id)
)
SELECT address, (row_number() OVER calls)::INT AS version_no, symbol, token_name, decimals,
    root_owner, total_supply, make_timestamp(epoch_us(fetched_at)) AS valid_from,
    make_timestamp(epoch_us(lead(fetched_at) OVER calls)) AS valid_to
FROM openings WINDOW calls AS (PARTITION BY address ORDER BY call_id)
