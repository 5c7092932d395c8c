-- Every valid, enabled rule under every scope preset, labelled by scope.
WITH rules AS (
  SELECT rule_id, rule, threshold, window_seconds FROM rule_specs
  WHERE enabled AND threshold >= 1 AND window_seconds >= 1
),
f AS (
  SELECT event_seq AS seq, source_ip, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND outcome = 'failure' AND timestamp IS NOT NULL
)
SELECT s.strategy, r.rule, a.source_ip, count(*) AS count, r.window_seconds, a.timestamp
FROM scope_presets s
CROSS JOIN rules r
CROSS JOIN f a
JOIN f b
  ON a.source_ip IS NOT DISTINCT FROM b.source_ip
 AND b.us > a.us - r.window_seconds * 1000000
 AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
 AND (s.bucket_seconds IS NULL
      OR floor(a.us / (s.bucket_seconds * 1000000.0)) = floor(b.us / (s.bucket_seconds * 1000000.0)))
GROUP BY s.scope_id, s.strategy, r.rule_id, r.rule, r.threshold, r.window_seconds, a.seq, a.source_ip, a.timestamp
HAVING count(*) >= r.threshold
