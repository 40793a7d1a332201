SELECT customer_id,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY event_time DESC NULLS LAST, event_id, landed_at
       )::INT AS rank,
       event_id, event_time, event_type, category, product_id, product_name, search_term
FROM {{enriched_events}}
WHERE customer_id IS NOT NULL
QUALIFY rank <= 20
