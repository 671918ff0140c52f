WITH RECURSIVE fundings AS (
    SELECT dst AS account, src AS funder, created_at AS funded_at, id FROM {{transfers}}
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY created_at, id) = 1
), trace AS (
    SELECT account, funder AS origin, funded_at AS time, id, 1 AS hops FROM fundings
    UNION ALL
    SELECT trace.account, funder, funded_at, f.id, hops + 1
    FROM trace JOIN fundings AS f ON f.account = origin AND (funded_at, f.id) < (time, trace.id)
)
SELECT account, funder, funded_at, origin, hops,
    count(*) OVER (PARTITION BY origin) AS origin_accounts
FROM fundings JOIN (
    SELECT account, arg_max(origin, hops) AS origin, max(hops) AS hops FROM trace GROUP BY account
) USING (account)
