SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM tokens_info
