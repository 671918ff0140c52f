-- `event_data` is equal as JSON, not as text.
SELECT id, json_merge_patch(
    j, '{"function_id": null, "parsed_type": null, "name": null, "headers": null}'
)::VARCHAR AS event_data
FROM {{checked_payloads}} WHERE outcome = 'event' AND reason IS NULL
