WITH queries AS (
    SELECT customer_id, session_id, event_time, event_id, landed_at, search_term AS query_text
    FROM clickstream_events
    WHERE event_type = 'search' AND customer_id IS NOT NULL AND event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00'
), catalog AS (FROM products)
SELECT customer_id, product_id, least(greatest(score, 0), 1) AS relevance_score, session_id,
       event_time AS created_at, event_time + INTERVAL 168 HOURS AS expires_at
FROM queries
JOIN {{product_scores}} USING (query_text)
WHERE understood AND rank = 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, product_id ORDER BY event_time DESC, event_id DESC, landed_at DESC
)
