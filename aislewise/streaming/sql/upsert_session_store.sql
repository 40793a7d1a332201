SELECT v.session_id, write_id, customer_id, v.last_seen, current_category,
       coalesce(json_array_length(v.cart_items), 0)::INT AS cart_lines,
       coalesce(list_sum([
           (line ->> '$.quantity')::DOUBLE * (line ->> '$.price')::DOUBLE
           FOR line IN json_extract(v.cart_items, '$[*]')
           IF json_type(line, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(line, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       ]), 0) AS cart_value,
       if(json_type(v.intent_snapshot, '$[0].category') = 'VARCHAR', v.intent_snapshot ->> '$[0].category', NULL)
           AS top_interest
FROM (
    FROM {{conform_sessions}}
    WHERE failed_rule IS NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY last_seen DESC, write_id DESC) = 1
) v
JOIN session_writes USING (write_id)
