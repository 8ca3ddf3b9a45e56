-- Event hours touched by deliveries in [2025-04-14, 2025-04-15).
WITH delivered AS (
    SELECT * FROM telemetry_events
    WHERE received_at >= TIMESTAMP '2025-04-14 00:00:00' AND received_at < TIMESTAMP '2025-04-15 00:00:00'
),
first AS (
    SELECT event_id, min(received_at) AS first_arrival FROM telemetry_events GROUP BY 1
)
SELECT date_trunc('hour', d.event_ts) AS period_start,
       count(*) AS arrivals,
       count(DISTINCT d.event_id) FILTER (
           WHERE f.first_arrival >= TIMESTAMP '2025-04-14 00:00:00'
             AND f.first_arrival < TIMESTAMP '2025-04-15 00:00:00') AS new_events
FROM delivered d JOIN first f USING (event_id)
GROUP BY 1
