-- What each customer with a profile has spent, to the cent.
SELECT loyalty_tier, customer_id, round(sum(total_amount), 2) AS lifetime_value, count(*) AS total_orders
FROM purchase_history
JOIN customer_profiles USING (customer_id)
WHERE total_amount IS NOT NULL
GROUP BY ALL
