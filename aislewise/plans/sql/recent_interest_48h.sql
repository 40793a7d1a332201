SELECT customer_id, category, sum(intent_score) AS recent_score
FROM {{enriched_events}}
WHERE customer_id IS NOT NULL AND event_time > TIMESTAMPTZ '2024-01-29 12:00:00+00'
GROUP BY ALL
