SELECT customer_id, category, sum(intent_score) AS intent_score
FROM {{enriched_events}}
WHERE customer_id IS NOT NULL AND event_time > TIMESTAMPTZ '2024-01-24 00:00:00+00'
GROUP BY ALL
