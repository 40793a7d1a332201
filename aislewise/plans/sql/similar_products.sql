WITH queries(query_text) AS (
    SELECT search_term
    FROM clickstream_events
    WHERE event_type = 'search' AND event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00'
), catalog AS (FROM products)
SELECT query_text AS search_term, rank, product_id, name, category, price, score
FROM {{product_scores}}
WHERE understood AND rank <= 5
