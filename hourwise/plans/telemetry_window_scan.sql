-- Raw deliveries of window [2025-04-14 09:00, 10:00).
SELECT * FROM telemetry_events
WHERE event_ts >= TIMESTAMP '2025-04-14 09:00:00' AND event_ts < TIMESTAMP '2025-04-14 10:00:00'
