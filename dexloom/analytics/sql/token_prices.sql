WITH seen AS {{window_swaps}}
SELECT token, price_raw,
    if(id IS NULL, NULL, price_raw * pow(10, coalesce(decimals, 9) - 9)) AS price,
    direct_volume, is_significant
FROM {{seen_quotes}} LEFT JOIN tokens_info ON id = token WHERE is_priced
