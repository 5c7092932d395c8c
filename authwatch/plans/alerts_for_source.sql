-- Logged alerts of 203.0.113.66, exact text.
WITH parsed AS (
  SELECT line_id,
         TRY_CAST(json_extract_string(line, '$.logged_at') AS DOUBLE) AS logged_at,
       json_extract_string(line, '$.strategy') AS strategy,
       json_extract_string(line, '$.rule') AS rule,
       json_extract_string(line, '$.source_ip') AS source_ip,
       TRY_CAST(json_extract_string(line, '$.count') AS BIGINT) AS count,
       TRY_CAST(json_extract_string(line, '$.window_seconds') AS BIGINT) AS window_seconds,
       TRY_CAST(json_extract_string(line, '$.timestamp') AS DOUBLE) AS timestamp
  FROM alert_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT * FROM parsed WHERE source_ip = '203.0.113.66'
