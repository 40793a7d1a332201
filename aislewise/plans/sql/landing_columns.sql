-- The columns of each landing dataset, in order, with their declared types.
WITH datasets(dataset, names) AS (
    VALUES
        ('products', ['product_id', 'name', 'category', 'subcategory', 'price', 'brand', 'description', 'tags',
                      'created_at']),
        ('customer_profiles', ['customer_id', 'first_name', 'last_name', 'email', 'credit_card_last4', 'age_bucket',
                               'gender', 'loyalty_tier', 'loyalty_points', 'ltv_score', 'preferred_categories',
                               'last_purchase_date', 'created_at']),
        ('purchase_history', ['transaction_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'total_amount',
                              'purchase_date', 'channel']),
        ('clickstream_events', ['event_id', 'session_id', 'customer_id', 'product_id', 'event_type', 'search_term',
                                'category', 'event_time', 'device_type', 'referrer'])
)
SELECT *, CASE
    WHEN column_name IN ('loyalty_points', 'quantity') THEN 'int'
    WHEN column_name IN ('price', 'ltv_score', 'unit_price', 'total_amount') THEN 'double'
    WHEN column_name = 'last_purchase_date' THEN 'date'
    WHEN column_name IN ('created_at', 'purchase_date', 'event_time') THEN 'timestamp'
END AS declared
FROM (
    SELECT dataset, len(names) AS width, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM datasets
)
