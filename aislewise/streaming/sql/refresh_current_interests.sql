SELECT * FROM {{current_interests}}
