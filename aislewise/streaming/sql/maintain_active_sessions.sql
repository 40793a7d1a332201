WITH events AS (
    FROM clickstream_events WHERE session_id IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
), sessions AS (
    SELECT session_id,
           last(customer_id ORDER BY event_time, event_id, landed_at) AS customer_id,
           max(event_time) AS last_seen,
           last(category ORDER BY event_time, event_id, landed_at) FILTER (category IS NOT NULL) AS current_category
    FROM events
    GROUP BY session_id
), lines AS (
    SELECT session_id, product_id, count(*) AS quantity, sum(price) AS amount
    FROM events
    LEFT JOIN products USING (product_id)
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY ALL
), carts AS (
    SELECT session_id, string_agg(product_id || ':' || quantity, '|' ORDER BY product_id) AS listed,
           sum(amount) AS total
    FROM lines
    GROUP BY session_id
), snapshots AS (
    SELECT customer_id, string_agg(category, '|' ORDER BY rank) AS categories
    FROM {{ranked_interests}}
    GROUP BY customer_id
)
SELECT sessions.*, coalesce(listed, '') AS cart, coalesce(total, 0) AS cart_value,
       coalesce(categories, '') AS intent_snapshot, last_seen > TIMESTAMPTZ '2024-01-31 11:30:00+00' AS is_active
FROM sessions
LEFT JOIN carts USING (session_id)
LEFT JOIN snapshots USING (customer_id)
