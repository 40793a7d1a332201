-- Every customer's five products, without the reasons, whose wording is free.
WITH queries AS {{interest_queries}}, catalog AS (FROM products)
SELECT customer_id, rank, query_text, product_id, name, category, price, score
FROM queries
JOIN {{product_scores}} USING (query_text)
WHERE rank <= 5
