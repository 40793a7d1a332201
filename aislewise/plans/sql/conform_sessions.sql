WITH filled AS (
    SELECT * REPLACE (
        coalesce(last_seen, if('last_seen' IN unset_columns, received_at, NULL)) AS last_seen,
        coalesce(cart_items, if('cart_items' IN unset_columns, '[]', NULL)) AS cart_items,
        coalesce(intent_snapshot, if('intent_snapshot' IN unset_columns, '[]', NULL)) AS intent_snapshot
    )
    FROM session_writes
)
SELECT write_id, session_id, CASE
           WHEN session_id IS NULL OR customer_id IS NULL OR last_seen IS NULL THEN 'not_null'
           WHEN length(session_id) > 100 OR length(customer_id) > 50 OR length(current_category) > 50 THEN 'length'
           WHEN NOT json_valid(cart_items) OR NOT json_valid(intent_snapshot) THEN 'json'
       END AS failed_rule,
       failed_rule IS NULL AND write_id > min(write_id) OVER (PARTITION BY session_id, failed_rule) AS repeats_key,
       last_seen, cart_items, intent_snapshot
FROM filled
