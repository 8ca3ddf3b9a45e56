-- The mart's measures per calendar day, user and device.
WITH events AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY received_at ASC NULLS LAST, event_ts ASC NULLS FIRST, user_id ASC NULLS FIRST,
                     prosthesis_id ASC NULLS FIRST, event_type ASC NULLS FIRST, signal_level ASC NULLS FIRST,
                     noise_level ASC NULLS FIRST, battery_level ASC NULLS FIRST) AS rn
        FROM telemetry_events)
    WHERE rn = 1
)
SELECT CAST(CAST(event_ts AS DATE) AS TIMESTAMP) AS period_start,
       CAST(CAST(event_ts AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS period_end,
       user_id, prosthesis_id,
       count(*) AS telemetry_events_count,
       count(*) FILTER (WHERE event_type = 'movement') AS movements_count,
       coalesce(avg(signal_level), 0.0) AS avg_signal_level,
       coalesce(avg(noise_level), 0.0) AS avg_noise_level,
       count(*) FILTER (WHERE event_type = 'error') AS errors_count,
       count(*) FILTER (WHERE battery_level < 15) AS battery_low_events
FROM events
GROUP BY 1, 2, 3, 4
