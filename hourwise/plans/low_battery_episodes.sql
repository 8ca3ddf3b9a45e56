-- Runs of consecutive hours with at least one low battery reading.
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
low_hours AS (
    SELECT user_id, prosthesis_id, date_trunc('hour', event_ts) AS hour, count(*) AS low_events
    FROM events
    WHERE battery_level < 15
    GROUP BY 1, 2, 3
),
numbered AS (
    SELECT *,
           date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', hour)
             - row_number() OVER (PARTITION BY user_id, prosthesis_id ORDER BY hour) AS run
    FROM low_hours
)
SELECT user_id, prosthesis_id,
       min(hour) AS episode_start,
       CAST(count(*) AS INTEGER) AS hours,
       sum(low_events)::BIGINT AS low_events
FROM numbered
GROUP BY user_id, prosthesis_id, run
