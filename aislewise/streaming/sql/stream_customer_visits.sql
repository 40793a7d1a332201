WITH pauses AS (
    SELECT customer_id, event_time, event_type,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY customer_id ORDER BY event_time) AS pause
    FROM clickstream_events
    WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM pauses
)
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS last_seen,
       count(*) AS event_count, count(*) FILTER (event_type = 'add_to_cart') AS cart_events
FROM numbered
GROUP BY customer_id, visit
