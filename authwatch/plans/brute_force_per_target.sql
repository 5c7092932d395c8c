-- Captured results under the SSH preset, then 60-second brute-force alerts for
-- each address and attacked service (ties by result_id).
WITH f AS (
  SELECT result_id AS seq, coalesce(source_ip, '127.0.0.1') AS source_ip, coalesce(dest_ip, 'ssh-server') AS dest_ip,
         coalesce(dest_port, 2222) AS dest_port, epoch_us(captured_at) AS us
  FROM raw_results
  WHERE coalesce(source_type, 'ssh') = 'ssh' AND returncode IS DISTINCT FROM 0
)
SELECT 'ssh_brute_force' AS rule, a.source_ip, a.dest_ip, a.dest_port, count(*) AS count,
       CAST(60 AS BIGINT) AS window_seconds, CAST(a.us AS DOUBLE) / 1e6 AS timestamp
FROM f a
JOIN f b
  ON a.source_ip = b.source_ip AND a.dest_ip = b.dest_ip AND a.dest_port = b.dest_port
 AND b.us > a.us - 60000000
 AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
GROUP BY a.seq, a.source_ip, a.dest_ip, a.dest_port, a.us
HAVING count(*) >= 5
