-- Every data line with its fields and, if a load refuses it, the reason.
WITH bad_values AS (
    SELECT line_id, arg_min(column_name, place) AS column_name
    FROM {{landing_values}}
    WHERE NOT list_contains(fits, declared)
    GROUP BY line_id
)
SELECT *, coalesce(fault, if(column_name IS NOT NULL, 'bad_value', NULL)) AS reason
FROM {{split_landing_lines}}
LEFT JOIN bad_values USING (line_id)
