SELECT *,
       rank() OVER (PARTITION BY customer_id ORDER BY round(intent_score, 9) DESC)::INT AS rank,
       TIMESTAMPTZ '2024-01-31 12:00:00+00' AS updated_at
FROM {{category_intent}}
QUALIFY rank <= 3
