-- One cleaned row per event.
WITH events AS (
    SELECT * FROM telemetry_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at NULLS LAST, event_ts NULLS FIRST, user_id NULLS FIRST, prosthesis_id NULLS FIRST,
                 event_type NULLS FIRST, signal_level NULLS FIRST, noise_level NULLS FIRST, battery_level NULLS FIRST
    ) = 1
),
plain AS (
    SELECT *, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13))) AS kind FROM events
)
SELECT event_id, event_ts, lower(trim(user_id, ' ' || chr(9) || chr(10) || chr(13))) AS user_id, prosthesis_id,
       CASE WHEN kind IN ('movement', 'error') THEN kind ELSE 'other' END AS event_type,
       signal_level, noise_level,
       CASE WHEN battery_level BETWEEN 0 AND 100 THEN battery_level END AS battery_level, received_at
FROM plain
