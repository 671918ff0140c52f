SELECT DISTINCT id, epoch_ms({{FEED_BUILD_TIME}}000) AS inserted_at FROM {{valid_records}}
