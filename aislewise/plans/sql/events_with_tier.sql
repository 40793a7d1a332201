SELECT e.*, loyalty_tier
FROM clickstream_events e
JOIN customer_profiles USING (customer_id)
