SELECT customer_id, ltv_score, last_purchase_date
FROM {{churn_risk}}
