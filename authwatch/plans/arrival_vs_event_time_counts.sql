-- Failures whose arrival-order count differs from their event-time count
-- (60 s window). Event time: failures of the address in (t - 60 s, t], ties
-- one by one in event_seq order. Arrival order: failures that arrived up to
-- this one and have not yet left the list; a failure j leaves at the first
-- later arrival with time >= t_j + 60 s.
WITH f AS (
  SELECT event_seq AS seq, source_ip, timestamp, CAST(round(timestamp * 1000000) AS BIGINT) AS us
  FROM auth_events
  WHERE source_type = 'ssh' AND outcome = 'failure' AND timestamp IS NOT NULL
),
by_time AS (
  SELECT a.seq, count(*) AS time_count
  FROM f a
  JOIN f b
    ON a.source_ip IS NOT DISTINCT FROM b.source_ip
   AND b.us > a.us - 60000000
   AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
  GROUP BY a.seq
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
by_arrival AS (
  SELECT a.seq, count(*) AS arrival_count
  FROM f a
  JOIN leaves b
    ON a.source_ip IS NOT DISTINCT FROM b.source_ip
   AND b.seq <= a.seq
   AND (b.left_at IS NULL OR b.left_at > a.seq)
  GROUP BY a.seq
)
SELECT f.seq AS event_seq, f.source_ip, f.timestamp, t.time_count, r.arrival_count
FROM f
JOIN by_time t ON t.seq = f.seq
JOIN by_arrival r ON r.seq = f.seq
WHERE t.time_count <> r.arrival_count
