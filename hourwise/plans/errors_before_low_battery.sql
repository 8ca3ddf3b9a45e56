-- Every low battery joined to the errors of the six hours before it.
WITH events AS ({events}),
levels AS (
    SELECT *, last_value(battery_level IGNORE NULLS) OVER (
        PARTITION BY user_id, prosthesis_id ORDER BY event_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS before
    FROM events
)
SELECT l.event_id, l.user_id, l.prosthesis_id, l.event_ts AS low_ts, count(*) AS errors, min(e.event_ts) AS first_error_ts
FROM levels l JOIN events e ON e.user_id = l.user_id AND e.prosthesis_id = l.prosthesis_id
WHERE l.battery_level < 15 AND l.before >= 15 AND e.event_type = 'error'
  AND e.event_ts >= l.event_ts - INTERVAL 6 HOUR AND (e.event_ts, e.event_id) < (l.event_ts, l.event_id)
GROUP BY ALL
