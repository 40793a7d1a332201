-- Every event with its product's name, its effective category, its weight and its score at the snapshot time.
SELECT
    e.* EXCLUDE (category),
    coalesce(p.category, e.category) AS category,
    p.name AS product_name,
    CASE event_type WHEN 'add_to_cart' THEN 5 WHEN 'search' THEN 3 WHEN 'product_view' THEN 2 ELSE 1 END
        AS event_weight,
    floor(epoch(event_time)) AS event_second,
    event_weight * pow(0.5, (epoch(TIMESTAMPTZ '2024-01-31 12:00:00+00') - event_second) / 172800) AS intent_score
FROM clickstream_events e
LEFT JOIN products p USING (product_id)
