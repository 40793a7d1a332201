SELECT h.*, name, category
FROM purchase_history h
JOIN products USING (product_id)
