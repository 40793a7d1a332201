WITH bodies AS (
    SELECT DISTINCT call_id, try_cast(response_body AS JSON) AS body FROM assistant_calls WHERE status_code = 200
), lists AS (
    SELECT call_id, [
        (t ->> '$') FOR t IN json_extract(body, '$.output[*].content[*].text')
        IF json_type(t) = 'VARCHAR' AND (t ->> '$') <> ''
    ] AS texts
    FROM bodies
), texts AS (
    SELECT call_id, generate_subscripts(texts, 1)::INT AS text_no, unnest(texts) AS text FROM lists
), answers AS (
    SELECT *, if(json_type(try_cast(text AS JSON)) = 'OBJECT', try_cast(text AS JSON), NULL) AS answer,
           json_extract(answer, '$.recommended_products[*]') AS items
    FROM texts
), items AS (
    SELECT call_id, text_no, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM answers
)
SELECT call_id, text_no, coalesce(item_no, 0) AS item_no,
       if(json_type(item, '$.product_id') = 'VARCHAR', item ->> '$.product_id', NULL) AS product_id,
       if(json_type(item, '$.name') = 'VARCHAR', item ->> '$.name', NULL) AS name,
       if(json_type(item, '$.category') = 'VARCHAR', item ->> '$.category', NULL) AS category,
       if(json_type(item, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> '$.price', NULL)::DOUBLE AS price,
       if(json_type(item, '$.reasoning') = 'VARCHAR', item ->> '$.reasoning', NULL) AS reasoning,
       if(json_type(answer, '$.reasoning') = 'VARCHAR', answer ->> '$.reasoning', NULL) AS summary,
       if(answer IS NULL, text, NULL) AS raw_text
FROM answers
LEFT JOIN items USING (call_id, text_no)
