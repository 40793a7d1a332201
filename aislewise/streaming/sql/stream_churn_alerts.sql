SELECT customer_id, ltv_score, last_purchase_date, min(landed_at) AS first_landed_at
FROM {{churn_risk}}
JOIN clickstream_events USING (customer_id)
WHERE event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00'
GROUP BY ALL
