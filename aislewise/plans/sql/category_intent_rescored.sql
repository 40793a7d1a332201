SELECT customer_id, category, count(*) AS event_count, sum(intent_score) AS intent_score,
       sum(event_weight * pow(0.5, (floor(epoch(landed_at)) - event_second) / 172800)) AS frozen_score
FROM {{enriched_events}}
WHERE customer_id IS NOT NULL AND event_time > TIMESTAMPTZ '2024-01-24 00:00:00+00'
GROUP BY ALL
