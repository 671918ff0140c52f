SELECT src AS pool, epoch_ms(side.created_at * 1000)::DATE AS event_day, token, count(*) AS swaps,
    count(DISTINCT sender) AS traders,
    coalesce(sum(src_amount) FILTER (token = src_token), 0) AS amount_in,
    coalesce(sum(dst_amount) FILTER (token = dst_token), 0) AS amount_out,
    coalesce(sum(pool_fee) FILTER (token = src_token), 0) AS pool_fees
FROM {{token_sides}} AS side JOIN chain_messages USING (id)
WHERE src IS NOT NULL AND side.created_at IS NOT NULL GROUP BY ALL
