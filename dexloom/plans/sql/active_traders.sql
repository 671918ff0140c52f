WITH seen AS {{window_swaps}}
SELECT token, count(DISTINCT sender) AS traders FROM {{seen_legs}}
WHERE token IS NOT NULL GROUP BY token
