-- Per device: latest event, last arrival and event count.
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
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, prosthesis_id ORDER BY event_ts DESC, event_id DESC) AS r
        FROM events)
    WHERE r = 1
),
counts AS (
    SELECT user_id, prosthesis_id, count(*) AS events FROM events GROUP BY 1, 2
),
arrivals AS (
    SELECT user_id, prosthesis_id, max(received_at) AS last_received_at
    FROM telemetry_events GROUP BY 1, 2
)
SELECT l.user_id, l.prosthesis_id,
       l.event_ts AS last_event_ts,
       l.event_type AS last_event_type,
       l.battery_level AS last_battery_level,
       a.last_received_at,
       c.events
FROM latest l
JOIN counts c USING (user_id, prosthesis_id)
LEFT JOIN arrivals a USING (user_id, prosthesis_id)
