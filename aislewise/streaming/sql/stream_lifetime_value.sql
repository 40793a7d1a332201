SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS lifetime_value,
       max(purchase_date) AS last_purchase_at
FROM (SELECT DISTINCT * FROM purchase_history)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
