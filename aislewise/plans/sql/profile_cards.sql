SELECT customer_id, loyalty_tier,
       format('{:,}', loyalty_points) AS points_text,
       format('{:.1f}', p.ltv_score) AS ltv_text,
       if(is_high_value, 'Yes', 'No') AS high_value,
       age_bucket, gender, preferred_categories, last_purchase_date, total_orders,
       if(round(total_spend, 2) <> 0, format('${:,.2f}', total_spend), '$0') AS spend_text
FROM customer_profiles p
JOIN {{flag_high_value}} USING (customer_id)
JOIN {{purchase_summary}} USING (customer_id)
