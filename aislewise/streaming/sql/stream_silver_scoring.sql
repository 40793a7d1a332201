SELECT * FROM {{score_events}}
