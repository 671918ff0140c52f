SELECT id, address, make_timestamp(epoch_us(build_time)) AS build_time, price FROM price_history AS h
WHERE address IS NOT NULL QUALIFY h.build_time = max(h.build_time) OVER (PARTITION BY address)
