SELECT pool, count(*) AS syncs, last(rate ORDER BY place) / first(rate ORDER BY place) AS rate_ratio,
    2 * sqrt(rate_ratio) / (1 + rate_ratio) AS divergence_factor,
    last(backing ORDER BY place) / first(backing ORDER BY place) AS fee_factor,
    divergence_factor * fee_factor AS return_vs_holding
FROM (
    SELECT pool, place, reserve1::DOUBLE / reserve0::DOUBLE AS rate,
        sqrt(reserve0::DOUBLE * reserve1::DOUBLE) / lp_supply::DOUBLE AS backing
    FROM {{placed_syncs}} WHERE reserve0 > 0 AND reserve1 > 0 AND lp_supply > 0
) GROUP BY pool HAVING syncs >= 2
