WITH catalog AS {{final_catalog}}, queries(query_text) AS (
    VALUES ('casual summer denim')
)
SELECT c.product_id, c.name, c.category, c.price, known_tokens, score AS test_score, CASE
    WHEN p.product_id IS NULL THEN 'added'
    WHEN c.description IS DISTINCT FROM p.description THEN 'reembedded'
    WHEN (c.name, c.category, c.price) IS DISTINCT FROM (p.name, p.category, p.price) THEN 'updated'
    ELSE 'unchanged'
END AS sync_state
FROM catalog c
JOIN {{product_scores}} s ON s.product_id = c.product_id
LEFT JOIN products p ON p.product_id = c.product_id
