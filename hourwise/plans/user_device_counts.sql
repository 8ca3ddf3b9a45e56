-- Per CRM user: devices owned, devices sending telemetry and their events.
WITH pairs AS (
    SELECT DISTINCT e.user_id, e.prosthesis_id, e.event_id
    FROM telemetry_events e
    WHERE EXISTS (SELECT 1 FROM crm_users c
                  WHERE c.user_id = e.user_id AND c.prosthesis_id = e.prosthesis_id)
)
SELECT c.user_id,
       count(*) AS crm_devices,
       coalesce(max(a.active_devices), 0)::BIGINT AS active_devices,
       coalesce(max(v.events), 0)::BIGINT AS events
FROM crm_users c
LEFT JOIN (SELECT user_id, count(DISTINCT prosthesis_id) AS active_devices FROM pairs GROUP BY 1) a
       ON a.user_id = c.user_id
LEFT JOIN (SELECT user_id, count(DISTINCT event_id) AS events FROM pairs GROUP BY 1) v
       ON v.user_id = c.user_id
GROUP BY c.user_id
