WITH records(dataset, record_id, text, items, instant) AS (
    SELECT 'products', product_id, description, tags, created_at FROM products
    UNION ALL
    SELECT 'customer_profiles', customer_id, last_name, preferred_categories, created_at FROM customer_profiles
    UNION ALL
    SELECT 'purchase_history', transaction_id, channel, NULL, purchase_date FROM purchase_history
    UNION ALL
    SELECT 'clickstream_events', event_id, search_term, NULL, event_time FROM clickstream_events
)
SELECT dataset, nullif(record_id, '') AS record_id, nullif(text, '') AS text_field,
       nullif(array_to_string(items, '|'), '') AS list_field,
       replace(strftime(instant AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_field
FROM records
