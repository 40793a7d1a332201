SELECT customer_id, count(purchase_history.customer_id) AS total_orders, sum(total_amount) AS total_spend
FROM customer_profiles
LEFT JOIN purchase_history USING (customer_id)
GROUP BY customer_id
