WITH credits AS (
    SELECT offer_id, total_amount
    FROM purchase_history
    JOIN personalized_offers USING (customer_id, product_id)
    WHERE created_at <= purchase_date AND purchase_date < expires_at
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC, offer_id) = 1
)
SELECT offer_type, discount_pct,
       count(DISTINCT o.offer_id) AS offers,
       count(DISTINCT c.offer_id) AS converted,
       converted / offers AS conversion_rate,
       coalesce(sum(total_amount), 0) AS revenue
FROM personalized_offers o
LEFT JOIN credits c ON c.offer_id = o.offer_id
WHERE product_id IS NOT NULL
GROUP BY offer_type, discount_pct
