SELECT token FROM {{listed_tokens}}
