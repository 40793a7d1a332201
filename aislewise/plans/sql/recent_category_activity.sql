SELECT customer_id, category, count(*) AS browse_count, count(DISTINCT session_id) AS sessions
FROM clickstream_events
WHERE event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00'
GROUP BY ALL
