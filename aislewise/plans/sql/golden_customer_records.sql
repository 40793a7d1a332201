WITH RECURSIVE accounts AS (
    SELECT customer_id, nullif(lower(trim(COLUMNS(['email', 'first_name', 'last_name', 'credit_card_last4']), ' ')), '')
    FROM customer_profiles
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (first_name, last_name, credit_card_last4)
), reachable(customer_id, member) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = member
)
SELECT r.customer_id, min(member) AS golden_id, count(*) AS accounts,
       coalesce(sum(loyalty_points), 0)::BIGINT AS total_points
FROM reachable r
JOIN customer_profiles p ON p.customer_id = member
GROUP BY r.customer_id
