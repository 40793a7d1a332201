WITH events AS (
    FROM clickstream_events WHERE session_id IS NOT NULL AND event_time IS NOT NULL
), viewings AS (
    FROM events WHERE event_type = 'product_view'
), carts AS (
    FROM events e
    SEMI JOIN viewings v ON v.session_id = e.session_id AND v.event_time <= e.event_time
    WHERE event_type = 'add_to_cart'
), sales AS (
    FROM events e
    SEMI JOIN carts c ON c.session_id = e.session_id AND c.event_time <= e.event_time
    WHERE event_type = 'purchase'
), entries AS (
    FROM events QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id, landed_at) = 1
)
SELECT device_type, referrer, count(*) AS sessions,
       count(*) FILTER (session_id IN (SELECT session_id FROM viewings)) AS viewed,
       count(*) FILTER (session_id IN (SELECT session_id FROM carts)) AS carted,
       count(*) FILTER (session_id IN (SELECT session_id FROM sales)) AS purchased
FROM entries
GROUP BY device_type, referrer
