-- Hours of the span with events and no successful aligned build.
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
per_hour AS (
    SELECT date_trunc('hour', event_ts) AS period_start, count(DISTINCT event_id) AS events
    FROM telemetry_events
    WHERE event_ts >= TIMESTAMP '2025-03-01 00:00:00' AND event_ts < TIMESTAMP '2025-05-01 00:00:00'
    GROUP BY 1
)
SELECT p.period_start, p.events,
       (SELECT count(*) FROM runs r WHERE r.period_start = p.period_start) AS runs
FROM per_hour p
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.period_start = p.period_start AND r.state = 'success')
