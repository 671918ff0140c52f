SELECT epoch_ms(epoch_us(received_at) // 1200000000 * 1200000) AS window_start,
    count(*) AS records, count(*) - count(id) AS invalid_records,
    count(*) FILTER (seq > first_seq) AS repeats,
    count(*) FILTER (lag_seconds > 1200) AS late_records,
    min(lag_seconds) AS min_lag, max(lag_seconds) AS max_lag, avg(lag_seconds) AS mean_lag
FROM message_feed
LEFT JOIN (SELECT *, min(seq) OVER (PARTITION BY id) AS first_seq FROM {{ingest_lag}}) USING (seq)
GROUP BY ALL
