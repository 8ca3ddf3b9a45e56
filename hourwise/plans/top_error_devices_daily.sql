-- The ten devices with the most errors per day.
WITH events AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY received_at ASC NULLS LAST, event_ts ASC NULLS FIRST, user_id ASC NULLS FIRST,
                     prosthesis_id ASC NULLS FIRST, event_type ASC NULLS FIRST, signal_level ASC NULLS FIRST,
                     noise_level ASC NULLS FIRST, battery_level ASC NULLS FIRST) AS rn
        FROM telemetry_events)
    WHERE rn = 1
),
per_device AS (
    SELECT CAST(event_ts AS DATE) AS day, user_id, prosthesis_id,
           count(*) FILTER (WHERE event_type = 'error') AS errors,
           count(*) AS events
    FROM events
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY day ORDER BY errors DESC, events DESC, user_id, prosthesis_id) AS place
    FROM per_device
    WHERE errors > 0
)
SELECT day, CAST(place AS INTEGER) AS place, user_id, prosthesis_id, errors, events
FROM ranked
WHERE place <= 10
