-- Each failure with its address's failures in the trailing 60 seconds.
WITH f AS (
  SELECT event_seq AS seq, source_ip, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND outcome = 'failure' AND timestamp IS NOT NULL
)
SELECT a.seq AS event_seq, a.source_ip, a.timestamp, count(*) AS count
FROM f a
JOIN f b
  ON a.source_ip IS NOT DISTINCT FROM b.source_ip
 AND b.us > a.us - 60000000
 AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
GROUP BY a.seq, a.source_ip, a.timestamp
