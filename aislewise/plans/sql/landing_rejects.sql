SELECT line_id, dataset, file_name, line_no, reason, column_name, line_text
FROM {{judged_landing_lines}}
WHERE reason IS NOT NULL
