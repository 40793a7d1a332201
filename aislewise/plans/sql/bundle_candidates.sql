WITH contents AS (
    SELECT DISTINCT customer_id, purchase_date, product_id
    FROM purchase_history
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM contents
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, a.holding, b.holding AS partner_holding, count(*) AS baskets
    FROM counted a
    JOIN counted b USING (customer_id, purchase_date)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, partner_id)::INT AS rank,
       partner_id, baskets,
       baskets / holding AS confidence,
       confidence / (partner_holding / (SELECT count(DISTINCT (customer_id, purchase_date)) FROM contents)) AS lift
FROM pairs
WHERE baskets >= 2
QUALIFY rank <= 3
