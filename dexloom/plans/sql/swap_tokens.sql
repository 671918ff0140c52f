SELECT DISTINCT token FROM {{token_sides}}
