SELECT customer_id, ltv_score, ltv_score >= quantile_disc(ltv_score, 0.9) OVER () AS is_high_value
FROM customer_profiles
