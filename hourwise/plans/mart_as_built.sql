-- The mart of each successfully built hour as its last build saw it.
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
seen AS (
    SELECT b.period_start, b.built_at, e.*
    FROM events e JOIN builds b ON date_trunc('hour', e.event_ts) = b.period_start
    WHERE e.received_at < b.built_at
),
rollup AS (
    SELECT period_start, built_at, user_id, prosthesis_id,
           count(*) AS telemetry_events_count,
           count(*) FILTER (WHERE event_type = 'movement') AS movements_count,
           coalesce(avg(signal_level), 0.0) AS avg_signal_level,
           coalesce(avg(noise_level), 0.0) AS avg_noise_level,
           count(*) FILTER (WHERE event_type = 'error') AS errors_count,
           count(*) FILTER (WHERE battery_level < 15) AS battery_low_events
    FROM seen GROUP BY 1, 2, 3, 4
),
crm_pick AS (
    SELECT * FROM (
        SELECT r.period_start, r.user_id, r.prosthesis_id, s.client_name, s.email, s.country,
               row_number() OVER (
                   PARTITION BY r.period_start, r.user_id, r.prosthesis_id
                   ORDER BY date_trunc('second', s.updated_at) DESC, s.load_seq DESC) AS rn
        FROM rollup r
        JOIN crm_snapshots s
          ON s.user_id = r.user_id AND s.prosthesis_id = r.prosthesis_id AND s.loaded_at <= r.built_at)
    WHERE rn = 1
),
as_built AS (
    SELECT r.period_start, r.period_start + INTERVAL 1 HOUR AS period_end, r.user_id, r.prosthesis_id,
           coalesce(c.client_name, '') AS crm_client_name,
           coalesce(c.email, '') AS crm_email,
           coalesce(c.country, '') AS crm_country,
           r.telemetry_events_count, r.movements_count, r.avg_signal_level, r.avg_noise_level,
           r.errors_count, r.battery_low_events, r.built_at
    FROM rollup r
    LEFT JOIN crm_pick c USING (period_start, user_id, prosthesis_id)
)
SELECT * FROM as_built
