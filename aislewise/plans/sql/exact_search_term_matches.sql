-- What the approximate search over each customer's latest terms would find if it were exact.
WITH terms AS (
    SELECT customer_id, search_term, max(event_time) AS last_used
    FROM clickstream_events
    WHERE event_type = 'search' AND event_time > TIMESTAMPTZ '2024-01-24 12:00:00+00'
      AND customer_id IS NOT NULL AND search_term IS NOT NULL
    GROUP BY ALL
), queries AS (
    SELECT customer_id, array_to_string(list(search_term ORDER BY last_used DESC, search_term)[1:3], ' ') AS query_text
    FROM terms
    GROUP BY customer_id
), catalog AS (FROM products)
SELECT customer_id, rank, query_text, product_id, name, category, price, score
FROM queries
JOIN {{product_scores}} USING (query_text)
WHERE understood AND rank <= 5
