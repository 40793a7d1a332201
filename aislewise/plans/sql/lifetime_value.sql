SELECT customer_id, sum(total_amount) AS lifetime_value, count(*) AS total_orders
FROM purchase_history
GROUP BY ALL
