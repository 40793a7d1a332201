-- How often a view of one product was followed, in its session, by a view of another.
WITH steps AS (
    SELECT lag(product_id) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS node, product_id AS target
    FROM {{first_deliveries}}
    SEMI JOIN products USING (product_id)
    WHERE event_type = 'product_view' AND session_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT node, target, count(*) AS weight
FROM steps
WHERE node <> target
GROUP BY ALL
