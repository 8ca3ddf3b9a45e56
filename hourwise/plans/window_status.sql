-- Every hour of the span with its aligned runs and the state of the latest.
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
spine AS (
    SELECT unnest(range(TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-05-01 00:00:00', INTERVAL 1 HOUR)) AS period_start
),
counts AS (
    SELECT period_start, count(*) AS runs, count(*) FILTER (WHERE state = 'success') AS successes
    FROM runs GROUP BY 1
),
last AS (
    SELECT period_start, state AS last_state FROM (
        SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY started_at DESC, run_id DESC) AS r
        FROM runs)
    WHERE r = 1
)
SELECT s.period_start, coalesce(c.runs, 0) AS runs, coalesce(c.successes, 0) AS successes, l.last_state
FROM spine s
LEFT JOIN counts c USING (period_start)
LEFT JOIN last l USING (period_start)
