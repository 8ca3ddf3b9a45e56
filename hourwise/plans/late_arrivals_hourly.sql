-- Per hour of event time: events, late events and the greatest delay in seconds.
WITH events AS (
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
)
SELECT date_trunc('hour', event_ts) AS period_start,
       count(*) AS events,
       count(*) FILTER (WHERE received_at >= date_trunc('hour', event_ts) + INTERVAL 1 HOUR) AS late_events,
       max(epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0 AS max_delay_seconds
FROM events
GROUP BY 1
