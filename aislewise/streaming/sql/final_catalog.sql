-- The catalog after the last change of every product.
WITH decided AS (
    FROM product_changes
    WHERE change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
)
FROM products ANTI JOIN decided USING (product_id)
UNION ALL BY NAME
FROM decided WHERE change_type <> 'delete'
