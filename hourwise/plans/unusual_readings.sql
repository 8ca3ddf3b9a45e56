-- Readings more than six median distances away from the device's median.
WITH events AS ({events}),
readings AS (
    SELECT event_id, 'signal' AS sensor, user_id, prosthesis_id, signal_level AS reading FROM events
    UNION ALL
    SELECT event_id, 'noise', user_id, prosthesis_id, noise_level FROM events
),
usual AS (
    SELECT sensor, user_id, prosthesis_id, median(reading) AS usual FROM readings
    WHERE reading IS NOT NULL AND NOT isnan(reading) GROUP BY ALL HAVING count(*) >= 20
),
spread AS (
    SELECT sensor, user_id, prosthesis_id, usual, median(abs(reading - usual)) AS spread
    FROM readings JOIN usual USING (sensor, user_id, prosthesis_id)
    WHERE reading IS NOT NULL AND NOT isnan(reading) GROUP BY ALL
)
SELECT event_id, sensor, user_id, prosthesis_id, reading, usual, spread
FROM readings JOIN spread USING (sensor, user_id, prosthesis_id)
WHERE NOT isnan(reading) AND abs(reading - usual) > 6 * spread
