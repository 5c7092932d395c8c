-- Auth events without an event time.
SELECT event_seq, source_type, source_ip, outcome, received_at
FROM auth_events
WHERE timestamp IS NULL
