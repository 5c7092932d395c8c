-- Volume and alert count per strategy for 5 failures in 60 seconds.
WITH f AS (
  SELECT event_seq AS seq, source_ip, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND outcome = 'failure' AND timestamp IS NOT NULL
),
counts AS (
  SELECT a.seq,
         count(*) AS full_count,
         count(*) FILTER (WHERE floor(a.us / 30000000.0) = floor(b.us / 30000000.0)) AS bucket_count
  FROM f a
  JOIN f b
    ON a.source_ip IS NOT DISTINCT FROM b.source_ip
   AND b.us > a.us - 60000000
   AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
  GROUP BY a.seq
),
volume AS (SELECT count(*) AS n FROM auth_events)
SELECT s.strategy, (SELECT n FROM volume) AS volume,
       CAST(CASE WHEN s.strategy = 'sliding_window'
                 THEN (SELECT count(*) FROM counts WHERE bucket_count >= 5)
                 ELSE (SELECT count(*) FROM counts WHERE full_count >= 5) END AS BIGINT) AS alert_count
FROM (VALUES ('serial'), ('batch'), ('sliding_window')) AS s(strategy)
