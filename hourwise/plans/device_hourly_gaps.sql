-- Hours without events between two active hours of a device, and how many of them no device was active in.
WITH events AS (
    SELECT * FROM telemetry_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at NULLS LAST, event_ts NULLS FIRST, user_id NULLS FIRST, prosthesis_id NULLS FIRST,
                 event_type NULLS FIRST, signal_level NULLS FIRST, noise_level NULLS FIRST, battery_level NULLS FIRST
    ) = 1
),
active AS (
    SELECT DISTINCT user_id, prosthesis_id, date_trunc('hour', event_ts) AS hour
    FROM events WHERE event_ts IS NOT NULL
),
steps AS (
    SELECT *, lead(hour) OVER (PARTITION BY user_id, prosthesis_id ORDER BY hour) AS gap_end FROM active
),
gaps AS (
    SELECT user_id, prosthesis_id, hour + INTERVAL 1 HOUR AS gap_start, gap_end,
           date_diff('hour', hour, gap_end) - 1 AS hours
    FROM steps WHERE date_diff('hour', hour, gap_end) > 1
)
SELECT g.user_id, g.prosthesis_id, g.gap_start, g.gap_end, g.hours, g.hours - count(f.hour) AS silent_hours
FROM gaps g LEFT JOIN (SELECT DISTINCT hour FROM active) f ON f.hour >= g.gap_start AND f.hour < g.gap_end
GROUP BY 1, 2, 3, 4, 5
