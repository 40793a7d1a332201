WITH items AS (
    SELECT call_id, i.product_id,
           p.product_id IS NOT NULL AS known,
           i.name IS DISTINCT FROM p.name AS other_name,
           (i.price IS NULL) <> (p.price IS NULL) OR abs(i.price - p.price) > 0.005 AS other_price
    FROM {{parse_recommendations}} i
    LEFT JOIN products p ON p.product_id = i.product_id
    WHERE item_no > 0
)
SELECT call_id,
       count(known) AS listed,
       count(DISTINCT product_id) AS distinct_products,
       count(*) FILTER (NOT known) AS unknown_products,
       count(*) FILTER (known AND other_name) AS wrong_names,
       count(*) FILTER (known AND other_price) AS wrong_prices,
       listed = 5 AND distinct_products = 5 AND unknown_products + wrong_names + wrong_prices = 0 AS is_valid
FROM (SELECT DISTINCT call_id FROM assistant_calls WHERE status_code = 200)
LEFT JOIN items USING (call_id)
GROUP BY call_id
