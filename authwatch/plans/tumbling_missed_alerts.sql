-- Failures that reach 5 in 60 seconds over the whole timeline but not
-- within their 30-second epoch-aligned bucket.
WITH f AS (
  SELECT event_seq AS seq, source_ip, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND outcome = 'failure' AND timestamp IS NOT NULL
),
counts AS (
  SELECT a.seq, a.source_ip, a.timestamp,
         count(*) AS full_count,
         count(*) FILTER (WHERE floor(a.us / 30000000.0) = floor(b.us / 30000000.0)) AS bucket_count
  FROM f a
  JOIN f b
    ON a.source_ip IS NOT DISTINCT FROM b.source_ip
   AND b.us > a.us - 60000000
   AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
  GROUP BY a.seq, a.source_ip, a.timestamp
)
SELECT seq AS event_seq, source_ip, timestamp, full_count, bucket_count
FROM counts
WHERE full_count >= 5 AND bucket_count < 5
