WITH listed AS (
    SELECT customer_id, first_name, last_name, ltv_score,
           customer_id IN (SELECT customer_id FROM {{churn_risk}}) AS is_churn_risk,
           customer_id IN (SELECT customer_id FROM {{lapsed_top_browsers}}) AS is_lapsed_top_browser
    FROM customer_profiles
), spend AS (
    SELECT customer_id, sum(total_amount) AS lifetime_value FROM purchase_history GROUP BY ALL
), recent AS (
    SELECT customer_id, sum(intent_score) AS score
    FROM {{enriched_events}}
    WHERE event_time > TIMESTAMPTZ '2024-01-29 12:00:00+00'
    GROUP BY ALL
)
SELECT reader_role, customer_id,
       if(reader_role = 'marketing_role', '****', first_name) AS first_name,
       if(reader_role = 'marketing_role', '****', last_name) AS last_name,
       ltv_score, is_churn_risk, is_lapsed_top_browser, lifetime_value, coalesce(score, 0) AS recent_score,
       category AS top_interest, updated_at
FROM listed
LEFT JOIN spend USING (customer_id)
LEFT JOIN recent USING (customer_id)
LEFT JOIN (FROM {{current_interests}} WHERE rank = 1) USING (customer_id),
     (VALUES ('marketing_role'), ('support_role')) readers(reader_role)
WHERE is_churn_risk OR is_lapsed_top_browser
