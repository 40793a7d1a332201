-- The answer to each request, without the response document, whose wording is free.
WITH bodies AS (
    SELECT DISTINCT call_id, try_cast(request_body AS JSON) AS body FROM assistant_calls
), requests AS (
    SELECT call_id,
           json_extract(body, '$.input[*]') AS messages,
           [1 FOR m IN messages IF json_type(m, '$.role') = 'VARCHAR' AND json_type(m, '$.content') = 'VARCHAR']
               AS sound,
           (json_type(body, '$.input') = 'ARRAY' AND len(sound) = len(messages)) IS TRUE AS answered,
           coalesce([(m ->> '$.content') FOR m IN messages IF (m ->> '$.role') = 'user'][1], '') AS asked,
           regexp_replace(asked, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS customer_id
    FROM bodies
), queries AS (
    SELECT call_id, customer_id, coalesce(interest_text, 'Denim Tops style recommendations') AS query_text
    FROM requests
    LEFT JOIN {{interest_texts}} USING (customer_id)
    WHERE answered
), catalog AS (
    FROM products
), lists AS (
    SELECT query_text, string_agg(product_id, '|' ORDER BY rank) AS listed
    FROM {{product_scores}} WHERE rank <= 5 GROUP BY query_text
)
SELECT call_id, answered, queries.customer_id, query_text, if(answered, coalesce(listed, ''), NULL) AS product_ids
FROM requests
LEFT JOIN queries USING (call_id)
LEFT JOIN lists USING (query_text)
