-- Hours of the span needing a rebuild.
WITH runs AS (
    SELECT *, data_interval_start AS period_start FROM etl_runs
    WHERE data_interval_start = date_trunc('hour', data_interval_start)
      AND data_interval_end = data_interval_start + INTERVAL 1 HOUR
),
builds AS (
    SELECT period_start, started_at AS built_at FROM (
        SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY started_at DESC, run_id DESC) AS r
        FROM runs WHERE state = 'success')
    WHERE r = 1
),
events AS (
SELECT event_id, event_ts, user_id, prosthesis_id, event_type, signal_level, noise_level,
       battery_level, received_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at ASC NULLS LAST, event_ts ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 prosthesis_id ASC NULLS FIRST, event_type ASC NULLS FIRST, signal_level ASC NULLS FIRST,
                 noise_level ASC NULLS FIRST, battery_level ASC NULLS FIRST) AS rn
    FROM telemetry_events)
WHERE rn = 1
),
per_hour AS (
    SELECT date_trunc('hour', event_ts) AS period_start, max(received_at) AS last_arrival
    FROM events
    WHERE date_trunc('hour', event_ts) >= TIMESTAMP '2025-03-01 00:00:00'
      AND date_trunc('hour', event_ts) < TIMESTAMP '2025-05-01 00:00:00'
    GROUP BY 1
)
SELECT p.period_start,
       CASE WHEN b.built_at IS NULL THEN 'never_built' ELSE 'late_events' END AS reason
FROM per_hour p LEFT JOIN builds b USING (period_start)
WHERE b.built_at IS NULL OR p.last_arrival >= b.built_at
