WITH messages AS (
    SELECT id, src FROM chain_messages UNION ALL SELECT id, src FROM {{insert_if_absent}}
), delivered AS (
    SELECT src AS id, arg_max(messages.id, last_seq) AS sync_id
    FROM {{accepted_events}} JOIN messages USING (id)
    WHERE name = 'Sync' GROUP BY src
)
SELECT id, token0, token1, lp, coalesce(delivered.sync_id, dex_pair.sync_id) AS sync_id
FROM dex_pair LEFT JOIN delivered USING (id)
UNION ALL
SELECT id, token0, token1, lp, sync_id FROM delivered JOIN {{pool_roots}} USING (id)
WHERE id NOT IN (SELECT id FROM dex_pair)
