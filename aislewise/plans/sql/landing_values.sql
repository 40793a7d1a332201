-- Every non-empty value of the lines that can be split, with the types whose format it fits.
SELECT *, [
    if(regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NOT NULL, 'int', ''),
    if(regexp_full_match(text, '-?\d+(\.\d+)?'), 'double', ''),
    if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND year(try_cast(text AS DATE)) > 0, 'date', ''),
    if(regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
       AND year(try_cast(text AS TIMESTAMP)) > 0, 'timestamp', '')
] AS fits
FROM (
    SELECT line_id, dataset, generate_subscripts(fields, 1) AS place, unnest(fields) AS text
    FROM {{split_landing_lines}}
    WHERE fault IS NULL
)
JOIN {{landing_columns}} USING (dataset, place)
WHERE text IS NOT NULL
