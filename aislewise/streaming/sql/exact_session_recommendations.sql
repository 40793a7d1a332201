-- What the approximate search for each session would find if it were exact.
WITH used AS (
    SELECT session_id, product_id, event_weight, description
    FROM {{enriched_events}}
    JOIN products USING (product_id)
    WHERE session_id IS NOT NULL AND event_time > TIMESTAMPTZ '2024-01-24 00:00:00+00'
), texts(text) AS (
    SELECT description FROM products
), vectors AS {{text_vectors}}, components AS (
    SELECT session_id, generate_subscripts(vector, 1) AS axis,
           unnest(vector) * event_weight / sqrt(list_dot_product(vector, vector)) AS component
    FROM used
    JOIN vectors ON text = description
), sessions AS (
    SELECT session_id, list(total ORDER BY axis) AS taste
    FROM (SELECT session_id, axis, sum(component) AS total FROM components GROUP BY ALL)
    GROUP BY session_id
), scored AS (
    SELECT session_id, product_id, coalesce(round(list_cosine_similarity(taste, vector), 9), 0) AS score
    FROM sessions, (FROM products LEFT JOIN vectors ON text = description)
)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, score, event_count
FROM scored
ANTI JOIN used USING (session_id, product_id)
JOIN (SELECT session_id, count(*) AS event_count FROM used GROUP BY ALL) USING (session_id)
QUALIFY rank <= 5
