SELECT id, created_at, last_seq, name, j, t
FROM {{attach_payloads}} JOIN {{checked_payloads}} USING (id)
WHERE outcome = 'event' AND reason IS NULL
