-- Required-column and primary-key violations of the event and CRM sources.
SELECT 'telemetry_events' AS table_name, check_name, violations FROM (
    SELECT 'null_event_id' AS check_name, count(*) FILTER (WHERE event_id IS NULL) AS violations FROM telemetry_events
    UNION ALL SELECT 'null_event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM telemetry_events
    UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM telemetry_events
    UNION ALL SELECT 'null_prosthesis_id', count(*) FILTER (WHERE prosthesis_id IS NULL) FROM telemetry_events
    UNION ALL SELECT 'null_event_type', count(*) FILTER (WHERE event_type IS NULL) FROM telemetry_events
    UNION ALL SELECT 'duplicate_key', count(event_id) - count(DISTINCT event_id) FROM telemetry_events)
UNION ALL
SELECT 'crm_users', check_name, violations FROM (
    SELECT 'null_user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM crm_users
    UNION ALL SELECT 'null_prosthesis_id', count(*) FILTER (WHERE prosthesis_id IS NULL) FROM crm_users
    UNION ALL SELECT 'null_client_name', count(*) FILTER (WHERE client_name IS NULL) FROM crm_users
    UNION ALL SELECT 'null_updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM crm_users
    UNION ALL SELECT 'duplicate_key',
        count(*) FILTER (WHERE user_id IS NOT NULL AND prosthesis_id IS NOT NULL)
        - count(DISTINCT (user_id, prosthesis_id)) FILTER (WHERE user_id IS NOT NULL AND prosthesis_id IS NOT NULL)
    FROM crm_users)
