WITH rules(table_name, column_name, outcomes) AS (
    SELECT 'products', 'price', list(price BETWEEN 9.99 AND 299.99) FROM products
    UNION ALL SELECT 'products', 'category',
        list(category IN ('Denim', 'Tops', 'Footwear', 'Accessories', 'Outerwear')) FROM products
    UNION ALL SELECT 'customer_profiles', 'loyalty_points',
        list(loyalty_points BETWEEN 0 AND 50000) FROM customer_profiles
    UNION ALL SELECT 'customer_profiles', 'ltv_score', list(ltv_score BETWEEN 0 AND 100) FROM customer_profiles
    UNION ALL SELECT 'customer_profiles', 'loyalty_tier',
        list(loyalty_tier IN ('Bronze', 'Silver', 'Gold', 'Platinum')) FROM customer_profiles
    UNION ALL SELECT 'purchase_history', 'quantity', list(quantity BETWEEN 1 AND 5) FROM purchase_history
    UNION ALL SELECT 'purchase_history', 'channel', list(channel IN ('web', 'mobile', 'in-store')) FROM purchase_history
    UNION ALL SELECT 'purchase_history', 'total_amount',
        list(abs(total_amount - quantity * unit_price) <= 0.005) FROM purchase_history
    UNION ALL SELECT 'clickstream_events', 'event_type',
        list(event_type IN ('page_view', 'product_view', 'add_to_cart', 'search', 'purchase')) FROM clickstream_events
    UNION ALL SELECT 'clickstream_events', 'device_type',
        list(device_type IN ('mobile', 'desktop', 'tablet')) FROM clickstream_events
)
SELECT table_name, column_name,
       coalesce(len([1 FOR holds IN outcomes IF holds]), 0) AS good_rows,
       coalesce(len([1 FOR holds IN outcomes IF NOT holds]), 0) AS bad_rows,
       coalesce(len([1 FOR holds IN outcomes IF holds IS NULL]), 0) AS null_rows
FROM rules
