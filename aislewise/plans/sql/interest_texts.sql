-- The search text of everybody who has an interest in a named category, with a profile or not.
SELECT customer_id, string_agg(category, ' ' ORDER BY rank) || ' style recommendations' AS interest_text
FROM {{ranked_interests}}
WHERE category IS NOT NULL
GROUP BY customer_id
