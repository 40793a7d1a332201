WITH steps AS (
    SELECT DISTINCT product_id, change_id, changed_at, CASE WHEN change_type <> 'delete'
        THEN struct_pack(name, category, subcategory, price, brand, description, tags, created_at) END AS state
    FROM (SELECT *, 'insert' AS change_type FROM products UNION ALL BY NAME FROM product_changes)
    WHERE change_type IN ('insert', 'update_postimage', 'delete')
), effective AS (
    FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY change_id NULLS FIRST)
)
SELECT product_id, (count(state) OVER in_order)::INT AS version, state.*,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM effective
WINDOW in_order AS (PARTITION BY product_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
