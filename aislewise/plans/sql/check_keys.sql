WITH keys(table_name, column_name, key_kind, entries) AS (
    SELECT 'products', 'product_id', 'primary', list(product_id) FROM products
    UNION ALL SELECT 'customer_profiles', 'customer_id', 'primary', list(customer_id) FROM customer_profiles
    UNION ALL SELECT 'purchase_history', 'transaction_id', 'primary', list(transaction_id) FROM purchase_history
    UNION ALL SELECT 'purchase_history', 'customer_id', 'foreign', list(customer_id) FROM purchase_history
    UNION ALL SELECT 'purchase_history', 'product_id', 'foreign', list(product_id) FROM purchase_history
    UNION ALL SELECT 'clickstream_events', 'event_id', 'primary', list(event_id) FROM clickstream_events
    UNION ALL SELECT 'clickstream_events', 'customer_id', 'foreign', list(customer_id) FROM clickstream_events
    UNION ALL SELECT 'clickstream_events', 'product_id', 'foreign', list(product_id) FROM clickstream_events
    UNION ALL SELECT 'personalized_offers', 'offer_id', 'primary', list(offer_id) FROM personalized_offers
    UNION ALL SELECT 'personalized_offers', 'customer_id', 'foreign', list(customer_id) FROM personalized_offers
    UNION ALL SELECT 'personalized_offers', 'product_id', 'foreign', list(product_id) FROM personalized_offers
), counts AS (
    SELECT table_name, column_name, key_kind, entry, count(*) AS n
    FROM (SELECT table_name, column_name, key_kind, unnest(entries) AS entry FROM keys)
    GROUP BY ALL
), judged AS (
    SELECT c.*, c.entry IS NOT NULL AND if(c.key_kind = 'primary', c.n > 1, parent.entry IS NULL) AS bad
    FROM counts c
    LEFT JOIN counts parent
      ON parent.key_kind = 'primary' AND parent.column_name = c.column_name AND parent.entry = c.entry
)
SELECT table_name, column_name, key_kind,
       coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (entry IS NULL), 0)::BIGINT AS null_rows,
       count(*) FILTER (bad) AS bad_values,
       coalesce(sum(n) FILTER (bad), 0)::BIGINT AS bad_rows
FROM (SELECT * EXCLUDE (entries) FROM keys)
LEFT JOIN judged USING (table_name, column_name, key_kind)
GROUP BY ALL
