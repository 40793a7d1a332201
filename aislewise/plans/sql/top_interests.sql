FROM {{current_interests}}
