SELECT insert_id, failed_rule, relevance_score, discount_pct, created_at
FROM {{judged_offer_inserts}}
