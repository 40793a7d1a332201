SELECT customer_id, ltv_score, percent_rank() OVER (ORDER BY ltv_score NULLS FIRST) AS ltv_pct
FROM customer_profiles
