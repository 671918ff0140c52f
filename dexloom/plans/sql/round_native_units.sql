WITH seen AS (SELECT 0 AS build, * FROM exchange_event)
SELECT id, direction, amount_native,
    (round(amount_native, -9)::HUGEINT // 1000000000)::DECIMAL(38, 0) AS whole_native
FROM {{seen_direct_legs}}
