-- The offer store after publishing, without the ids of new offers, which are free.
WITH proposed AS (
    SELECT customer_id,
           translate(category, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') || '20' AS offer_code,
           arg_min(product_id, rank) AS product_id, least(greatest(max(score), 0), 1) AS relevance_score
    FROM {{recommended_products}}
    SEMI JOIN {{ranked_interests}} USING (customer_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, offer_code, o.offer_id AS previous_offer_id,
       coalesce(n.product_id, o.product_id) AS product_id,
       coalesce(n.relevance_score, o.relevance_score) AS relevance_score,
       if(n.product_id IS NULL, o.offer_type, 'discount') AS offer_type,
       if(n.product_id IS NULL, o.discount_pct, 20) AS discount_pct,
       if(n.product_id IS NULL, o.expires_at, TIMESTAMPTZ '2024-02-07 12:00:00+00') AS expires_at,
       coalesce(o.created_at, TIMESTAMPTZ '2024-01-31 12:00:00+00') AS created_at,
       CASE WHEN n.product_id IS NULL THEN 'kept' WHEN o.offer_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM proposed n
FULL JOIN personalized_offers o USING (customer_id, offer_code)
