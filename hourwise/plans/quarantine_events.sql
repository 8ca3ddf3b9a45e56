-- Delivered events breaking a source rule, one row per event and reason.
WITH per_event AS (
    SELECT event_id,
           count(*) AS copies,
           bool_or(event_type IS NULL OR event_type NOT IN ('movement', 'error', 'other')) AS unknown,
           bool_or(battery_level IS NOT NULL AND (battery_level < 0 OR battery_level > 100)) AS battery
    FROM telemetry_events
    GROUP BY 1
)
SELECT event_id, 'unknown_event_type' AS reason, copies FROM per_event WHERE unknown
UNION ALL
SELECT event_id, 'battery_out_of_range', copies FROM per_event WHERE battery
UNION ALL
SELECT event_id, 'redelivered', copies FROM per_event WHERE copies > 1
