-- 60-second alerts whose time falls on 2026-03-10 (UTC), counted over the
-- whole table so the minute before midnight is history.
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
 AND b.us > a.us - 60000000
 AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
WHERE a.timestamp >= 1773100800 AND a.timestamp < 1773187200
GROUP BY a.seq, a.source_ip, a.timestamp
HAVING count(*) >= 5
