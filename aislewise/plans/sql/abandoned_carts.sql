WITH carts AS (
    SELECT customer_id, product_id, max(event_time) AS last_added, count(DISTINCT event_id) AS times_added, price
    FROM clickstream_events
    JOIN products USING (product_id)
    WHERE event_type = 'add_to_cart' AND customer_id IS NOT NULL
      AND event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00' AND event_time <= TIMESTAMPTZ '2024-01-31 12:00:00+00'
    GROUP BY ALL
)
SELECT c.*,
       EXISTS (FROM {{active_offers}} o WHERE o.customer_id = c.customer_id AND o.product_id = c.product_id)
           AS has_offer
FROM carts c
ANTI JOIN purchase_history h
  ON h.customer_id = c.customer_id AND h.product_id = c.product_id AND purchase_date >= last_added
WHERE last_added <= TIMESTAMPTZ '2024-01-31 11:30:00+00'
