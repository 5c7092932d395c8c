-- 60-second brute-force alerts over the decodable messages, ties by msg_seq.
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
),
f AS (SELECT msg_seq AS seq, source_ip, us FROM decoded WHERE source_type = 'ssh' AND outcome = 'failure')
SELECT 'ssh_brute_force' AS rule, a.source_ip, count(*) AS count,
       CAST(60 AS BIGINT) AS window_seconds, CAST(a.us AS DOUBLE) / 1e6 AS timestamp
FROM f a
JOIN f b
  ON a.source_ip IS NOT DISTINCT FROM b.source_ip
 AND b.us > a.us - 60000000
 AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
GROUP BY a.seq, a.source_ip, a.us
HAVING count(*) >= 5
