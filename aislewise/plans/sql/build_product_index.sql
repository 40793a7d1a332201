WITH queries(query_text) AS (VALUES ('casual summer denim')), catalog AS (FROM products)
SELECT product_id, name, category, price, known_tokens, score AS test_score
FROM {{product_scores}}
