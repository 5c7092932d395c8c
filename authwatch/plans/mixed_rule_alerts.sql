-- Brute force (5 in 60 seconds) and guessed passwords (a success after 3
-- failures in 300 seconds) under every scope preset.
WITH e AS (
  SELECT row_number() OVER () AS row_id, event_seq, source_ip, outcome, timestamp,
         CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND timestamp IS NOT NULL
),
rules(rule, alerts_on, threshold, window_seconds) AS (
  VALUES ('ssh_brute_force', 'failure', 5, CAST(60 AS BIGINT)),
         ('success_after_failures', 'success', 3, CAST(300 AS BIGINT))
)
SELECT s.strategy, r.rule, a.source_ip, count(*) AS count, r.window_seconds, a.timestamp
FROM scope_presets s
CROSS JOIN rules r
JOIN e a ON a.outcome = r.alerts_on
JOIN e b
  ON a.source_ip IS NOT DISTINCT FROM b.source_ip
 AND b.outcome = 'failure'
 AND b.us > a.us - r.window_seconds * 1000000
 AND (b.us < a.us OR (b.us = a.us AND b.event_seq <= a.event_seq))
 AND (s.bucket_seconds IS NULL
      OR floor(a.us / (s.bucket_seconds * 1000000.0)) = floor(b.us / (s.bucket_seconds * 1000000.0)))
GROUP BY s.scope_id, s.strategy, r.rule, r.threshold, r.window_seconds, a.row_id, a.source_ip, a.timestamp
HAVING count(*) >= r.threshold
