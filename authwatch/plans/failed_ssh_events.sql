-- Failed SSH logins with a time: exact, case-sensitive matches.
SELECT event_seq, source_ip, timestamp
FROM auth_events
WHERE source_type = 'ssh' AND outcome = 'failure' AND timestamp IS NOT NULL
