-- First deliveries arriving at or after their hour closed, each reported once.
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY received_at ASC NULLS LAST, event_ts ASC NULLS FIRST, user_id ASC NULLS FIRST,
                     prosthesis_id ASC NULLS FIRST, event_type ASC NULLS FIRST, signal_level ASC NULLS FIRST,
                     noise_level ASC NULLS FIRST, battery_level ASC NULLS FIRST) AS rn
        FROM telemetry_events)
    WHERE rn = 1
)
SELECT event_id, event_ts, user_id, prosthesis_id, received_at,
       (epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0 AS delay_seconds
FROM first
WHERE received_at >= date_trunc('hour', event_ts) + INTERVAL 1 HOUR
