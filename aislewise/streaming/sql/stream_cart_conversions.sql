SELECT DISTINCT event_id, transaction_id, customer_id, product_id, event_time, purchase_date, total_amount
FROM {{first_deliveries}}
JOIN purchase_history USING (customer_id, product_id)
WHERE event_type = 'add_to_cart' AND purchase_date BETWEEN event_time AND event_time + INTERVAL 24 HOURS
