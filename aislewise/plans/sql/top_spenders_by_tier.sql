SELECT loyalty_tier,
       row_number() OVER (PARTITION BY loyalty_tier ORDER BY lifetime_value DESC, customer_id)::INT AS rank,
       customer_id, lifetime_value, total_orders,
       lifetime_value / nullif(round(sum(lifetime_value) OVER (PARTITION BY loyalty_tier), 2), 0) AS tier_share
FROM {{spend_by_buyer}}
QUALIFY rank <= 100
