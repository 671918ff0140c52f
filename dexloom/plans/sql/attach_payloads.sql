SELECT * FROM (
    SELECT id, first(created_at ORDER BY seq) AS created_at, min(seq) AS first_seq,
        max(seq) AS last_seq
    FROM {{decode_queue}} GROUP BY id
) LEFT JOIN (SELECT DISTINCT * FROM decoded_payloads) USING (id)
