-- The event store: one row per event id, from its earliest delivery.
SELECT event_id, event_ts, user_id, prosthesis_id, event_type, signal_level, noise_level,
       battery_level, received_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at ASC NULLS LAST, event_ts ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 prosthesis_id ASC NULLS FIRST, event_type ASC NULLS FIRST, signal_level ASC NULLS FIRST,
                 noise_level ASC NULLS FIRST, battery_level ASC NULLS FIRST) AS rn
    FROM telemetry_events)
WHERE rn = 1
