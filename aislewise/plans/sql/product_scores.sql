-- The cosine of every pair from the including statement's queries(query_text) and catalog.
WITH texts(text) AS (
    SELECT query_text FROM queries UNION SELECT description FROM catalog
), vectors AS {{text_vectors}}
SELECT query_text, product_id, name, category, price,
       coalesce(d.known_tokens, 0)::INT AS known_tokens,
       q.vector IS NOT NULL AS understood,
       coalesce(round(list_cosine_similarity(q.vector, d.vector), 9), 0) AS score,
       row_number() OVER (PARTITION BY query_text ORDER BY score DESC, product_id)::INT AS rank
FROM (FROM (SELECT DISTINCT query_text FROM queries) LEFT JOIN vectors ON text = query_text) q,
     (FROM catalog LEFT JOIN vectors ON text = description) d
