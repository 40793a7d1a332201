WITH events AS (
    SELECT loyalty_tier, category, event_weight, (event_time AT TIME ZONE 'UTC')::DATE AS happened
    FROM {{enriched_events}}
    JOIN customer_profiles USING (customer_id)
), totals AS (
    SELECT loyalty_tier, category, event_date,
           coalesce(sum(event_weight) FILTER (happened = event_date), 0)::BIGINT AS interest,
           coalesce(sum(event_weight) FILTER (happened < event_date), 0)::BIGINT AS prior_interest
    FROM (SELECT DATE '2024-01-25' + n::INT AS event_date FROM range(7) days(n))
    JOIN events ON happened IN (event_date, event_date - 7)
    GROUP BY ALL
)
SELECT *, interest / nullif(prior_interest, 0) AS growth
FROM totals
