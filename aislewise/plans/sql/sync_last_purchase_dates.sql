WITH dates AS (
    SELECT customer_id, last_purchase_date AS previous_date,
           greatest(last_purchase_date, (max(purchase_date) AT TIME ZONE 'UTC')::DATE) AS new_date
    FROM customer_profiles
    LEFT JOIN purchase_history USING (customer_id)
    GROUP BY customer_id, last_purchase_date
)
SELECT customer_id, previous_date, new_date AS last_purchase_date,
       new_date IS DISTINCT FROM previous_date AS changed,
       (new_date < DATE '2024-01-01') IS TRUE AS is_lapsed
FROM dates
