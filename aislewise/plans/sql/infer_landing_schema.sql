WITH counts AS (
    SELECT dataset, column_name, count(text) AS filled,
           count(*) FILTER ('int' IN fits AND NOT regexp_matches(text, '^-?0\d')) AS int_values,
           count(*) FILTER ('double' IN fits AND NOT regexp_matches(text, '^-?0\d')) AS double_values,
           count(*) FILTER ('date' IN fits) AS date_values,
           count(*) FILTER ('timestamp' IN fits) AS timestamp_values
    FROM {{landing_columns}}
    LEFT JOIN {{landing_values}} USING (dataset, column_name)
    GROUP BY dataset, column_name
)
SELECT *, CASE
    WHEN filled = 0 THEN 'string'
    WHEN 100 * int_values >= 99 * filled THEN 'int'
    WHEN 100 * double_values >= 99 * filled THEN 'double'
    WHEN 100 * date_values >= 99 * filled THEN 'date'
    WHEN 100 * timestamp_values >= 99 * filled THEN 'timestamp'
    ELSE 'string'
END AS inferred_type
FROM counts
