SELECT unnest(generate_series({{PERIOD_START}} + 1200, {{BUILD_TIME}}, 1200)) AS build
