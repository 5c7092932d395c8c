-- Captured results under the SSH preset, then 60-second brute-force alerts
-- (ties by result_id).
WITH e AS (
  SELECT result_id AS seq,
         coalesce(source_type, 'ssh') AS source_type,
         coalesce(source_ip, '127.0.0.1') AS source_ip,
         CASE WHEN returncode = 0 THEN 'success' ELSE 'failure' END AS outcome,
         epoch_us(captured_at) AS us
  FROM raw_results
),
f AS (SELECT seq, source_ip, us FROM e WHERE source_type = 'ssh' AND outcome = 'failure')
SELECT 'ssh_brute_force' AS rule, a.source_ip, count(*) AS count,
       CAST(60 AS BIGINT) AS window_seconds, CAST(a.us AS DOUBLE) / 1e6 AS timestamp
FROM f a
JOIN f b
  ON a.source_ip = b.source_ip
 AND b.us > a.us - 60000000
 AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
GROUP BY a.seq, a.source_ip, a.us
HAVING count(*) >= 5
