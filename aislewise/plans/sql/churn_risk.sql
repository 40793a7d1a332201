SELECT customer_id, first_name, last_name, loyalty_tier, ltv_score, last_purchase_date
FROM customer_profiles
SEMI JOIN (FROM clickstream_events WHERE event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00') USING (customer_id)
WHERE ltv_score > 70 AND last_purchase_date < DATE '2024-01-01'
