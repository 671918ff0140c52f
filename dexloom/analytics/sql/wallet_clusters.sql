WITH RECURSIVE links AS (
    SELECT sender AS wallet, recipient AS other FROM exchange_event
    UNION SELECT recipient, sender FROM exchange_event
), reached AS (
    SELECT wallet, wallet AS start FROM links WHERE wallet IS NOT NULL
    UNION
    SELECT other, start FROM reached JOIN links USING (wallet) WHERE other > start
), members AS (
    SELECT wallet, min(start) AS cluster_id,
        (SELECT count(*) FROM exchange_event WHERE sender = wallet) AS swaps
    FROM reached GROUP BY wallet
)
SELECT wallet, cluster_id, count(*) OVER whole AS cluster_size,
    (sum(swaps) OVER whole)::BIGINT AS cluster_swaps
FROM members WINDOW whole AS (PARTITION BY cluster_id)
