SELECT * FROM {{period_builds}}
JOIN exchange_event ON created_at > build - 86400 AND created_at <= build
