WITH aged AS (SELECT *, {{BUILD_TIME}}000000 - micros AS age FROM {{usable_prices}} WHERE age >= 0)
SELECT address, arg_min(aged.price, age) AS price, make_timestamp(max(micros)) AS price_time,
    arg_min(aged.price, age) / arg_min(aged.price, age) FILTER (age >= 3600e6) AS ratio_1h,
    arg_min(aged.price, age) / arg_min(aged.price, age) FILTER (age >= 86400e6) AS ratio_24h
FROM aged GROUP BY address
