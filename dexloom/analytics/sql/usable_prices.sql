SELECT address, epoch_us(build_time) AS micros, max(price)::DOUBLE AS price FROM price_history
WHERE address IS NOT NULL AND price > 0 GROUP BY ALL
