SELECT customer_id, first_name, last_name, loyalty_tier, ltv_score, last_purchase_date
FROM customer_profiles
QUALIFY percent_rank() OVER (ORDER BY ltv_score NULLS FIRST) >= 0.9
    AND last_purchase_date < DATE '2024-01-01'
    AND customer_id IN {{category_browsers}}
