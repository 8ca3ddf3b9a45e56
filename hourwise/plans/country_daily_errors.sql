-- Daily error rates per country of each device's latest CRM record.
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
SELECT CAST(e.event_ts AS DATE) AS day,
       coalesce(c.country, '') AS country,
       count(DISTINCT (e.user_id, e.prosthesis_id)) AS devices,
       count(*) AS events,
       count(*) FILTER (WHERE e.event_type = 'error') AS errors,
       (count(*) FILTER (WHERE e.event_type = 'error')) / count(*) AS error_rate
FROM events e
LEFT JOIN crm c ON e.user_id = c.user_id AND e.prosthesis_id = c.prosthesis_id
GROUP BY 1, 2
