-- Logged alerts per address; a null address is its own row.
WITH parsed AS (
  SELECT json_extract_string(line, '$.source_ip') AS source_ip
  FROM alert_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT source_ip, count(*) AS alert_count FROM parsed GROUP BY source_ip
