WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY round(intent_score, 9) DESC, category NULLS LAST
           )::INT AS rank
    FROM {{category_intent}}
)
SELECT * FROM ranked WHERE ranked.rank <= 3
