-- Brute-force alerts: a failure alerts when its address has at least 5
-- failures in (t - 60 s, t], itself included and ties counted one by one
-- in event_seq order.
WITH f AS (
  SELECT event_seq AS seq, source_ip, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND outcome = 'failure' AND timestamp IS NOT NULL
)
SELECT 'ssh_brute_force' AS rule, a.source_ip, count(*) AS count,
       CAST(60 AS BIGINT) AS window_seconds, a.timestamp
FROM f a
JOIN f b
  ON a.source_ip IS NOT DISTINCT FROM b.source_ip
 AND b.us > a.us - CAST(60 AS BIGINT) * 1000000
 AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
GROUP BY a.seq, a.source_ip, a.timestamp
HAVING count(*) >= 5
