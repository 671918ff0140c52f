SELECT id, reason, body FROM {{checked_payloads}} WHERE reason IS NOT NULL
