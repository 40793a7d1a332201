WITH totals AS (
    SELECT p.category, product_id, p.name, sum(intent_score) AS intent_score,
           count(DISTINCT customer_id) AS unique_customers
    FROM {{enriched_events}}
    JOIN products p USING (product_id)
    WHERE event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00'
    GROUP BY ALL
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY round(intent_score, 6) DESC, product_id)::INT AS rank,
       product_id, name, intent_score, unique_customers
FROM totals
QUALIFY rank <= 10
