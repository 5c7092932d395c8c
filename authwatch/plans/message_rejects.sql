-- Messages that are not a JSON object or have no usable event time.
WITH objects AS (
  SELECT msg_seq, value FROM event_messages
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
timed AS (
  SELECT msg_seq, value,
         coalesce(
           CAST(TRY_CAST(json_extract_string(value, '$.timestamp') AS DECIMAL(24,6)) * 1000000 AS BIGINT),
           epoch_us(TRY_CAST(json_extract_string(value, '$.timestamp') AS TIMESTAMPTZ))
         ) AS us
  FROM objects
),
decoded AS (
  SELECT msg_seq, us,
         json_extract_string(value, '$.source_type') AS source_type,
         json_extract_string(value, '$.source_ip') AS source_ip,
         coalesce(
           json_extract_string(value, '$.outcome'),
           CASE json_extract_string(value, '$.metadata.success')
             WHEN 'true' THEN 'success' WHEN 'false' THEN 'failure' END
         ) AS outcome
  FROM timed
  WHERE us IS NOT NULL
)
SELECT m.msg_seq, m.value
FROM event_messages m
WHERE m.msg_seq NOT IN (SELECT msg_seq FROM decoded)
