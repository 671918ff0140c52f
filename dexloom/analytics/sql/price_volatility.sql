SELECT address, count(*) AS builds, sqrt(avg(change * change)) AS volatility,
    max(price) AS peak_price, min(price / peak) AS trough_ratio
FROM (
    SELECT *, ln(price / lag(price) OVER builds) AS change, max(price) OVER builds AS peak
    FROM {{usable_prices}} WINDOW builds AS (PARTITION BY address ORDER BY micros)
) GROUP BY address
