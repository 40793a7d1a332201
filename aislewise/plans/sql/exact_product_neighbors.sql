-- What the approximate search for similar products would find if it were exact.
WITH texts(text) AS (
    SELECT description FROM products
), embedded AS (
    SELECT product_id, vector FROM products JOIN {{text_vectors}} ON text = description
)
SELECT a.product_id, b.product_id AS neighbor_id,
       round(list_cosine_similarity(a.vector, b.vector), 9) AS score,
       row_number() OVER (PARTITION BY a.product_id ORDER BY score DESC, b.product_id)::INT AS rank
FROM embedded a
JOIN embedded b ON a.product_id <> b.product_id
QUALIFY rank <= 5
