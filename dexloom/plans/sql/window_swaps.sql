SELECT {{BUILD_TIME}}::BIGINT AS build, * FROM exchange_event
WHERE created_at > {{BUILD_TIME}} - 86400 AND created_at <= {{BUILD_TIME}}
