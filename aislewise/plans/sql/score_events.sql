SELECT event_id, session_id, customer_id, event_type, search_term, category, product_name, product_id,
       event_time, device_type, referrer, event_weight, intent_score
FROM {{enriched_events}}
