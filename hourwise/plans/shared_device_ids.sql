-- Device ids reported under more than one user id.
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
shared AS (
    SELECT prosthesis_id, count(DISTINCT user_id) AS owners, count(*) AS events
    FROM events GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
),
first AS (
    SELECT prosthesis_id, user_id AS first_user_id FROM (
        SELECT *, row_number() OVER (PARTITION BY prosthesis_id ORDER BY event_ts, event_id) AS r
        FROM events)
    WHERE r = 1
)
SELECT s.prosthesis_id, s.owners, s.events, f.first_user_id
FROM shared s JOIN first f USING (prosthesis_id)
