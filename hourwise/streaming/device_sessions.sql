-- A session starts at an event more than an hour after the one before.
WITH events AS ({events}),
marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER device + INTERVAL 1 HOUR, true) AS new
    FROM events WINDOW device AS (PARTITION BY user_id, prosthesis_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY user_id, prosthesis_id ORDER BY event_ts) AS session FROM marked
)
SELECT user_id, prosthesis_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'movement') AS movements, count(*) FILTER (WHERE event_type = 'error') AS errors
FROM numbered GROUP BY user_id, prosthesis_id, session
