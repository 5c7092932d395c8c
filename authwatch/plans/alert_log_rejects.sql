-- Log lines that are not one JSON object.
SELECT line_id, file_path, line
FROM alert_lines
WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
