SELECT * FROM {{queue_json_source}} WHERE created_at > {{BUILD_TIME}}
