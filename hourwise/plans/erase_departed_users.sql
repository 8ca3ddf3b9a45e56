-- Rows of the stored tables that belong to users who were staged once and have left the CRM.
WITH events AS ({events}),
departed AS (
    SELECT lower(trim(user_id, ' ' || chr(9) || chr(10) || chr(13))) AS who FROM crm_snapshots
    EXCEPT
    SELECT lower(trim(user_id, ' ' || chr(9) || chr(10) || chr(13))) FROM crm_users
),
hours AS (SELECT DISTINCT date_trunc('hour', event_ts) AS h, user_id, prosthesis_id FROM events),
tables AS (
    SELECT 'telemetry_events' AS table_name, user_id FROM events
    UNION ALL SELECT 'stg_crm_users', user_id FROM crm_snapshots
    UNION ALL SELECT 'stg_telemetry_hourly', user_id FROM hours
    UNION ALL SELECT 'report_mart_user_telemetry_hourly', user_id FROM hours
)
SELECT table_name, count(d.who) AS rows_removed, count(*) - count(d.who) AS rows_left
FROM tables t LEFT JOIN departed d ON d.who = lower(trim(t.user_id, ' ' || chr(9) || chr(10) || chr(13)))
GROUP BY table_name
