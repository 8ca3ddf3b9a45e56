-- Fleet-wide totals per hour.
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
SELECT date_trunc('hour', event_ts) AS period_start,
       count(DISTINCT (user_id, prosthesis_id)) AS active_devices,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'error') AS errors,
       count(*) FILTER (WHERE battery_level < 15) AS low_battery,
       coalesce(avg(signal_level), 0.0) AS avg_signal
FROM events
GROUP BY 1
