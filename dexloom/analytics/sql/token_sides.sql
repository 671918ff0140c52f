-- One row per swap and distinct non-null token on its two sides.
SELECT *, unnest(list_distinct([src_token, dst_token])) AS token FROM exchange_event
