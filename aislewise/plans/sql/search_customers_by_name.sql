SELECT *
FROM customer_profiles
WHERE lower(first_name) LIKE '%en_v%' OR lower(last_name) LIKE '%en_v%'
