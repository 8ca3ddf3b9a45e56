-- One alert per device and day with a low battery reading.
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
SELECT user_id, prosthesis_id, CAST(event_ts AS DATE) AS day,
       min(event_ts) AS first_low_ts, min(battery_level) AS min_battery, count(*) AS low_events
FROM first
WHERE battery_level < 15
GROUP BY 1, 2, 3
