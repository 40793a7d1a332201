SELECT customer_id, coalesce(interest_text, 'Denim Tops style recommendations') AS query_text
FROM customer_profiles
LEFT JOIN {{interest_texts}} USING (customer_id)
