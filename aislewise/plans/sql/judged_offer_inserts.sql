-- Every insert after its defaults, with the first rule that it breaks.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(offer_id, if('offer_id' IN unset_columns, uuid()::VARCHAR, NULL)) AS offer_id,
        coalesce(relevance_score, if('relevance_score' IN unset_columns, 0, NULL)) AS relevance_score,
        coalesce(discount_pct, if('discount_pct' IN unset_columns, 0, NULL)) AS discount_pct,
        coalesce(created_at, if('created_at' IN unset_columns, received_at, NULL)) AS created_at
    )
    FROM offer_inserts
), checked AS (
    SELECT *, CASE
        WHEN offer_id IS NULL OR customer_id IS NULL OR offer_code IS NULL OR offer_type IS NULL
          OR expires_at IS NULL OR created_at IS NULL THEN 'not_null'
        WHEN NOT regexp_full_match(offer_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}') THEN 'uuid'
        WHEN greatest(length(customer_id), length(offer_code), length(product_id)) > 50
          OR length(offer_type) > 20 OR length(session_id) > 100 THEN 'length'
        WHEN offer_type NOT IN ('discount', 'bundle', 'loyalty_bonus') THEN 'offer_type'
        WHEN discount_pct NOT BETWEEN 0 AND 50 THEN 'discount'
    END AS row_rule
    FROM filled
)
SELECT *, CASE
           WHEN row_rule IS NOT NULL THEN row_rule
           WHEN lower(offer_id) IN (SELECT lower(offer_id) FROM personalized_offers) THEN 'duplicate'
           WHEN insert_id > min(insert_id) OVER (PARTITION BY lower(offer_id), row_rule) THEN 'duplicate'
       END AS failed_rule
FROM checked
