-- Successful SSH logins after at least 3 failures of the address in 300 seconds.
WITH e AS (
  SELECT event_seq, source_ip, outcome, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND timestamp IS NOT NULL
)
SELECT a.event_seq, a.source_ip, a.timestamp, count(*) AS failure_count
FROM e a
JOIN e b
  ON a.source_ip IS NOT DISTINCT FROM b.source_ip
 AND b.us > a.us - 300000000
 AND (b.us < a.us OR (b.us = a.us AND b.event_seq < a.event_seq))
WHERE a.outcome = 'success' AND b.outcome = 'failure'
GROUP BY a.event_seq, a.source_ip, a.timestamp
HAVING count(*) >= 3
