-- What goes into each customer's prompt.
WITH interests AS (
    SELECT customer_id, string_agg(coalesce(category, 'null'), '|' ORDER BY rank) AS listed
    FROM {{ranked_interests}} GROUP BY customer_id
), purchases AS (
    SELECT customer_id, string_agg(product_id, '|' ORDER BY rank) AS listed
    FROM {{last_purchases}} GROUP BY customer_id
), candidates AS (
    SELECT customer_id, string_agg(product_id, '|' ORDER BY rank) AS listed
    FROM {{recommended_products}} GROUP BY customer_id
)
SELECT customer_id,
       coalesce(interests.listed, '') AS interest_categories,
       coalesce(purchases.listed, '') AS purchase_product_ids,
       coalesce(candidates.listed, '') AS candidate_product_ids
FROM customer_profiles
LEFT JOIN interests USING (customer_id)
LEFT JOIN purchases USING (customer_id)
LEFT JOIN candidates USING (customer_id)
