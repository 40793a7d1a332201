SELECT c.customer_id, loyalty_tier, ltv_score, (DATE '2024-01-31' - last_purchase_date)::INT AS days_lapsed,
       i.category AS top_interest, offer_id, offer_code
FROM {{churn_risk}} c
LEFT JOIN {{ranked_interests}} i ON i.customer_id = c.customer_id AND i.rank = 1
LEFT JOIN {{active_offers}} o ON o.customer_id = c.customer_id
LEFT JOIN products p ON p.product_id = o.product_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.customer_id
    ORDER BY (p.category = i.category) IS TRUE DESC, relevance_score DESC NULLS LAST, offer_id
)
