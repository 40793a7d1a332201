SELECT customer_id, count(*) AS active_offers, avg(relevance_score) AS avg_relevance, max(discount_pct) AS max_discount
FROM {{active_offers}}
GROUP BY customer_id
