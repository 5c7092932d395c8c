-- Arrival-order brute-force alerts. A failure j leaves its address's list at
-- the first later arrival k (event_seq order) with time >= t_j + 60 s, since
-- k removes every time <= t_k - 60 s. A failure's count is the number of
-- failures of the address that arrived up to it and have not yet left.
WITH f AS (
  SELECT event_seq AS seq, source_ip, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND outcome = 'failure' AND timestamp IS NOT NULL
),
leaves AS (
  SELECT j.seq, j.source_ip, min(k.seq) AS left_at
  FROM f j
  LEFT JOIN f k
    ON j.source_ip IS NOT DISTINCT FROM k.source_ip
   AND k.seq > j.seq
   AND k.us >= j.us + 60000000
  GROUP BY j.seq, j.source_ip
),
counted AS (
  SELECT a.seq, a.source_ip, a.timestamp, count(*) AS count
  FROM f a
  JOIN leaves b
    ON a.source_ip IS NOT DISTINCT FROM b.source_ip
   AND b.seq <= a.seq
   AND (b.left_at IS NULL OR b.left_at > a.seq)
  GROUP BY a.seq, a.source_ip, a.timestamp
)
SELECT seq AS event_seq, 'ssh_brute_force' AS rule, source_ip, count,
       CAST(60 AS BIGINT) AS window_seconds, timestamp
FROM counted
WHERE count >= 5
