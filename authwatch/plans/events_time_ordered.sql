-- Gapless positions by time, ties by event_seq, untimed rows last.
SELECT event_seq, row_number() OVER (ORDER BY timestamp ASC NULLS LAST, event_seq ASC) AS position
FROM auth_events
