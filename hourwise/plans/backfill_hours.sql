-- The stored mart windows of [2025-04-01, 2025-05-01) after the backfill.
WITH mart AS (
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
rollup AS (
    SELECT date_trunc('hour', event_ts) AS period_start, user_id, prosthesis_id,
           count(*) AS telemetry_events_count,
           count(*) FILTER (WHERE event_type = 'movement') AS movements_count,
           coalesce(avg(signal_level), 0.0) AS avg_signal_level,
           coalesce(avg(noise_level), 0.0) AS avg_noise_level,
           count(*) FILTER (WHERE event_type = 'error') AS errors_count,
           count(*) FILTER (WHERE battery_level < 15) AS battery_low_events
    FROM events
    GROUP BY 1, 2, 3
),
versions AS (
    SELECT user_id, prosthesis_id, client_name, email, country, updated_at, load_seq, 0 AS is_current
    FROM crm_snapshots
    UNION ALL
    SELECT user_id, prosthesis_id, client_name, email, country, updated_at, NULL, 1
    FROM crm_users
),
crm AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, prosthesis_id
            ORDER BY date_trunc('second', updated_at) DESC NULLS LAST, is_current DESC,
                     load_seq DESC NULLS LAST) AS rn
        FROM versions)
    WHERE rn = 1
)
SELECT r.period_start,
       r.period_start + INTERVAL 1 HOUR AS period_end,
       r.user_id,
       r.prosthesis_id,
       coalesce(c.client_name, '') AS crm_client_name,
       coalesce(c.email, '') AS crm_email,
       coalesce(c.country, '') AS crm_country,
       r.telemetry_events_count,
       r.movements_count,
       r.avg_signal_level,
       r.avg_noise_level,
       r.errors_count,
       r.battery_low_events
FROM rollup r
LEFT JOIN crm c ON r.user_id = c.user_id AND r.prosthesis_id = c.prosthesis_id
)
SELECT * FROM mart
WHERE period_start >= TIMESTAMP '2025-04-01 00:00:00' AND period_start < TIMESTAMP '2025-05-01 00:00:00'
