WITH offers AS (
    SELECT customer_id, count(*) AS held,
           first(offer_code ORDER BY relevance_score DESC NULLS LAST, offer_id) AS best_offer_code
    FROM {{active_offers}}
    GROUP BY customer_id
)
SELECT customer_id, loyalty_tier, loyalty_points, ltv_score, total_orders, total_spend,
       top_interest, top_product_id, coalesce(held, 0) AS active_offers, best_offer_code
FROM customer_profiles
JOIN {{purchase_summary}} USING (customer_id)
LEFT JOIN (SELECT customer_id, category AS top_interest FROM {{ranked_interests}} WHERE rank = 1) USING (customer_id)
LEFT JOIN (SELECT customer_id, product_id AS top_product_id FROM {{recommended_products}} WHERE rank = 1)
    USING (customer_id)
LEFT JOIN offers USING (customer_id)
