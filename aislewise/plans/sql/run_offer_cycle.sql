WITH held AS MATERIALIZED (
    SELECT *, 'imported' AS origin FROM personalized_offers
    UNION ALL BY NAME
    SELECT *, 'accepted' AS origin FROM {{judged_offer_inserts}} WHERE failed_rule IS NULL
), final AS (
    WITH personalized_offers AS (FROM held) FROM {{published_offers}}
)
SELECT f.customer_id, count(*) AS active_offers, avg(f.relevance_score) AS avg_relevance,
       max(f.discount_pct) AS max_discount,
       count(*) FILTER (origin = 'imported') AS imported_offers,
       count(*) FILTER (origin = 'accepted') AS accepted_offers,
       count(*) FILTER (origin IS NULL) AS published_offers
FROM final f
LEFT JOIN held ON held.offer_id = f.previous_offer_id
WHERE f.expires_at > TIMESTAMPTZ '2024-01-31 12:00:00+00'
GROUP BY f.customer_id
