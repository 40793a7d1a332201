WITH times AS (
    SELECT TIMESTAMPTZ '2024-01-10 12:00:00+00' + to_hours(168 * n) AS feature_time FROM range(4) weeks(n)
), purchases AS (
    SELECT DISTINCT *, purchase_date > feature_time - to_hours(90 * 24) AS recent
    FROM purchase_history
    JOIN times ON purchase_date <= feature_time
), buying AS (
    SELECT customer_id, feature_time,
           min((feature_time AT TIME ZONE 'UTC')::DATE - (purchase_date AT TIME ZONE 'UTC')::DATE)::INT AS idle_days,
           count(*) FILTER (recent) AS orders, sum(total_amount) FILTER (recent) AS spend
    FROM purchases
    GROUP BY ALL
), browsing AS (
    SELECT customer_id, feature_time, count(*) AS events, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (event_type = 'add_to_cart' AND event_time > feature_time - to_hours(7 * 24)) AS carts
    FROM {{first_deliveries}}
    JOIN times
      ON landed_at <= feature_time AND event_time <= feature_time AND event_time > feature_time - to_hours(30 * 24)
    GROUP BY ALL
)
SELECT customer_id, feature_time, idle_days AS days_since_purchase,
       coalesce(orders, 0) AS orders_90d, coalesce(spend, 0) AS spend_90d,
       coalesce(events, 0) AS events_30d, coalesce(sessions, 0) AS sessions_30d, coalesce(carts, 0) AS carts_7d
FROM (SELECT customer_id, feature_time FROM customer_profiles, times)
LEFT JOIN buying USING (customer_id, feature_time)
LEFT JOIN browsing USING (customer_id, feature_time)
