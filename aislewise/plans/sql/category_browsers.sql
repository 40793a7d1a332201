SELECT DISTINCT customer_id
FROM clickstream_events
WHERE category = 'Denim' AND event_time > TIMESTAMPTZ '2024-01-01 12:00:00+00'
