-- Every data line with its fields, or with the fault that keeps it from being split.
SELECT l.*,
       [
           nullif(if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f), '')
           FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] AS fields,
       CASE
           WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'quoting'
           WHEN len(fields) <> width THEN 'field_count'
       END AS fault
FROM landing_lines l
JOIN (SELECT DISTINCT dataset, width FROM {{landing_columns}}) USING (dataset)
WHERE line_no <> 1 AND line_text <> ''
