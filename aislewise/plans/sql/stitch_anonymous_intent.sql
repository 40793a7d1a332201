WITH owners AS (
    SELECT session_id, min(customer_id) AS owner_id
    FROM clickstream_events
    GROUP BY session_id
    HAVING count(DISTINCT customer_id) = 1
)
SELECT coalesce(e.customer_id, owner_id) AS customer_id, category,
       sum(e.intent_score) AS intent_score,
       coalesce(sum(e.intent_score) FILTER (e.customer_id IS NULL), 0) AS stitched_score,
       count(*) FILTER (e.customer_id IS NULL) AS stitched_events
FROM {{enriched_events}} e
LEFT JOIN owners USING (session_id)
WHERE coalesce(e.customer_id, owner_id) IS NOT NULL AND event_time > TIMESTAMPTZ '2024-01-24 00:00:00+00'
GROUP BY 1, 2
