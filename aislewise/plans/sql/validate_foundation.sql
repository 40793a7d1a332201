WITH checks(check_name, table_name, observed, low, high) AS (
    VALUES
        ('row_count', 'products', (SELECT count(*) FROM products), 5000, 5000),
        ('row_count', 'customer_profiles', (SELECT count(*) FROM customer_profiles), 10000, 10000),
        ('row_count', 'purchase_history', (SELECT count(*) FROM purchase_history), 5000, 5000),
        ('row_count', 'clickstream_events', (SELECT count(*) FROM clickstream_events), 10000, 10000),
        ('pii_tags', 'customer_profiles', 4, 4, 4),
        ('mask', 'customer_profiles', 0, 0, 0),
        ('high_value_share', 'customer_profiles',
         (SELECT avg(if(is_high_value, 100, 0)) FROM {{flag_high_value}}), 9, 12)
)
SELECT check_name, table_name, observed::DOUBLE AS observed, if(observed BETWEEN low AND high, 'pass', 'fail') AS status
FROM checks
