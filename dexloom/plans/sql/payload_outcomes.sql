SELECT id, deliveries, status, coalesce(outcome, 'pending') AS outcome
FROM (SELECT id, count(*) AS deliveries FROM {{decode_queue}} GROUP BY id)
LEFT JOIN {{checked_payloads}} USING (id)
