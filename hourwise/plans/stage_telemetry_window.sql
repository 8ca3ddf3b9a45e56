-- The staged rollup of window [2025-04-14 09:00, 10:00).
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
SELECT TIMESTAMP '2025-04-14 09:00:00' AS period_start,
       TIMESTAMP '2025-04-14 10:00:00' AS period_end,
       user_id, prosthesis_id,
       count(*) AS telemetry_events_count,
       count(*) FILTER (WHERE event_type = 'movement') AS movements_count,
       coalesce(avg(signal_level), 0.0) AS avg_signal_level,
       coalesce(avg(noise_level), 0.0) AS avg_noise_level,
       count(*) FILTER (WHERE event_type = 'error') AS errors_count,
       count(*) FILTER (WHERE battery_level < 15) AS battery_low_events
FROM events
WHERE event_ts >= TIMESTAMP '2025-04-14 09:00:00' AND event_ts < TIMESTAMP '2025-04-14 10:00:00'
GROUP BY user_id, prosthesis_id
