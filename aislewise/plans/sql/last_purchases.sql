SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date DESC NULLS LAST, transaction_id)::INT AS rank,
       transaction_id, product_id, name, category, total_amount, purchase_date
FROM {{purchases_with_products}}
WHERE customer_id IS NOT NULL
QUALIFY rank <= 5
