SELECT * FROM {{chain_events}}
