SELECT *, TIMESTAMPTZ '2024-01-31 12:00:00+00' AS updated_at
FROM {{ranked_interests}}
