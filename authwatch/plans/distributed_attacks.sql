-- Times with 5 addresses failing at one service within 60 seconds, grouped into attacks.
WITH f AS (
  SELECT coalesce(source_ip, '127.0.0.1') AS source_ip, coalesce(dest_ip, 'ssh-server') AS dest_ip,
         coalesce(dest_port, 2222) AS dest_port, epoch_us(captured_at) AS us
  FROM raw_results
  WHERE coalesce(source_type, 'ssh') = 'ssh' AND returncode IS DISTINCT FROM 0
),
signals AS (
  SELECT a.dest_ip, a.dest_port, a.us, count(DISTINCT b.source_ip) AS sources
  FROM (SELECT DISTINCT dest_ip, dest_port, us FROM f) a
  JOIN f b ON a.dest_ip = b.dest_ip AND a.dest_port = b.dest_port AND b.us > a.us - 60000000 AND b.us <= a.us
  GROUP BY ALL HAVING count(DISTINCT b.source_ip) >= 5
),
opened AS (
  SELECT *, coalesce(us - lag(us) OVER (PARTITION BY dest_ip, dest_port ORDER BY us) > 1800000000, true) AS opens FROM signals
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY dest_ip, dest_port ORDER BY us) AS attack FROM opened
),
attacks AS (
  SELECT dest_ip, dest_port, attack, min(us) AS started, max(us) AS ended, max(sources) AS peak_sources
  FROM numbered GROUP BY ALL
)
SELECT a.dest_ip, a.dest_port, make_timestamp(started) AS started_at, make_timestamp(ended) AS ended_at,
       count(*) AS failure_count, count(DISTINCT f.source_ip) AS source_count, any_value(peak_sources) AS peak_sources
FROM attacks a
JOIN f ON a.dest_ip = f.dest_ip AND a.dest_port = f.dest_port AND f.us > started - 60000000 AND f.us <= ended
GROUP BY a.dest_ip, a.dest_port, started, ended
