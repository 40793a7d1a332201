WITH wanted AS (
    SELECT lookup_id,
           regexp_replace(search_text, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')
               AS typed_id,
           list_contains(caller_roles, 'marketing_role') AS masked
    FROM portal_lookups
    WHERE search_by = 'id'
)
SELECT lookup_id, p.* REPLACE (
    if(masked, '****', first_name) AS first_name,
    if(masked, '****', last_name) AS last_name,
    if(masked, '****', email) AS email,
    if(masked, '****', credit_card_last4) AS credit_card_last4
)
FROM wanted
JOIN customer_profiles p ON customer_id = nullif(typed_id, '')
