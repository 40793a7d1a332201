SELECT transaction_id, h.customer_id, total_amount, event_id, event_time AS touch_time, referrer
FROM purchase_history h
LEFT JOIN clickstream_events e
  ON e.customer_id = h.customer_id
 AND event_type IS DISTINCT FROM 'purchase'
 AND event_time <= purchase_date AND event_time > purchase_date - INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_time DESC, event_id DESC, landed_at) = 1
