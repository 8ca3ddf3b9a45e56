-- Built hours with events arriving at or after their last successful build.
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
arrivals AS (
    SELECT event_id, date_trunc('hour', event_ts) AS period_start, received_at AS arrived FROM events
)
SELECT b.period_start, b.built_at,
       count(*) FILTER (WHERE a.arrived >= b.built_at) AS late_events,
       count(*) AS total_events
FROM builds b JOIN arrivals a USING (period_start)
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE a.arrived >= b.built_at) > 0
