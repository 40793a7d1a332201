SELECT loyalty_tier, category, count(*) AS event_count, count(DISTINCT customer_id) AS unique_customers
FROM {{events_with_tier}}
WHERE event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00'
GROUP BY ALL
