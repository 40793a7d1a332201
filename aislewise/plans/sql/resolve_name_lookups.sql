WITH searches AS (
    SELECT lookup_id, '%' || lower(nullif(search_text, '')) || '%' AS pattern,
           list_contains(caller_roles, 'marketing_role') AS masked
    FROM portal_lookups
    WHERE search_by = 'name'
)
SELECT lookup_id, count(customer_id) AS match_count,
       if(count(customer_id) = 1, min(customer_id), NULL) AS selected_customer_id
FROM searches
LEFT JOIN customer_profiles
  ON if(masked, '****', lower(first_name)) LIKE pattern OR if(masked, '****', lower(last_name)) LIKE pattern
GROUP BY lookup_id
