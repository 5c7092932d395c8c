-- Brute-force alerts and guessed passwords of each address, parted where more
-- than 1800 seconds lie between two of them.
WITH e AS (
  SELECT event_seq, source_ip, outcome, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND timestamp IS NOT NULL
),
signals AS (
  SELECT a.event_seq, a.source_ip, a.outcome, a.timestamp, a.us, count(*) AS n
  FROM e a
  JOIN e b
    ON a.source_ip IS NOT DISTINCT FROM b.source_ip
   AND b.outcome = 'failure'
   AND b.us > a.us - CASE a.outcome WHEN 'failure' THEN 60000000 ELSE 300000000 END
   AND (b.us < a.us OR (b.us = a.us AND b.event_seq <= a.event_seq))
  WHERE a.outcome IN ('failure', 'success')
  GROUP BY ALL
  HAVING count(*) >= CASE a.outcome WHEN 'failure' THEN 5 ELSE 3 END
),
opened AS (
  SELECT *, coalesce(us - lag(us) OVER (PARTITION BY source_ip ORDER BY us, event_seq) > 1800000000, true) AS opens
  FROM signals
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY source_ip ORDER BY us, event_seq ROWS UNBOUNDED PRECEDING) AS incident
  FROM opened
)
SELECT source_ip, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) FILTER (outcome = 'failure') AS alert_count,
       max(n) FILTER (outcome = 'failure') AS peak_count,
       count(*) FILTER (outcome = 'success') AS guessed_logins
FROM numbered
GROUP BY source_ip, incident
