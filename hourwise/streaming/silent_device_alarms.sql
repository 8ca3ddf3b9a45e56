-- Arrivals after which a device was silent for more than 72 hours.
WITH events AS ({events}),
arrivals AS (SELECT DISTINCT user_id, prosthesis_id, received_at FROM events),
following AS (
    SELECT *, lead(received_at) OVER (PARTITION BY user_id, prosthesis_id ORDER BY received_at) AS next FROM arrivals
)
SELECT user_id, prosthesis_id, received_at AS last_arrival, received_at + INTERVAL 72 HOUR AS alarm_at
FROM following
WHERE coalesce(next, (SELECT max(received_at) FROM telemetry_events)) > received_at + INTERVAL 72 HOUR
