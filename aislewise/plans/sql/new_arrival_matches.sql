WITH queries AS (
    SELECT customer_id, array_to_string([c FOR c IN preferred_categories IF c IS NOT NULL][1:3], ' ') AS query_text
    FROM customer_profiles
), catalog AS (
    FROM products WHERE created_at > TIMESTAMPTZ '2024-01-01 12:00:00+00'
)
SELECT customer_id, rank, product_id, name, category, price, score
FROM queries
JOIN {{product_scores}} USING (query_text)
WHERE understood AND rank <= 5
