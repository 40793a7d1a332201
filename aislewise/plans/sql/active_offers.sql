SELECT offer_id, customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY relevance_score DESC NULLS FIRST, offer_id)::INT AS rank,
       offer_code, product_id, relevance_score, offer_type, discount_pct, expires_at, created_at
FROM personalized_offers
WHERE expires_at > TIMESTAMPTZ '2024-01-31 12:00:00+00'
