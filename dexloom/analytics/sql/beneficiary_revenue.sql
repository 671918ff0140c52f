SELECT *, sum(fees) OVER (PARTITION BY beneficiary, token ORDER BY event_day) AS fees_to_date FROM (
    SELECT beneficiary, src_token AS token, epoch_ms(created_at * 1000)::DATE AS event_day,
        count(*) AS swaps, sum(beneficiary_fee) AS fees
    FROM exchange_event WHERE beneficiary_fee > 0 GROUP BY ALL
) WHERE beneficiary IS NOT NULL AND token IS NOT NULL AND event_day IS NOT NULL
