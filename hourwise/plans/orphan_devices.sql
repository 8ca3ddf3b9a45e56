-- Devices sending telemetry with no CRM record in the current CRM or any load.
WITH known AS (
    SELECT user_id, prosthesis_id FROM crm_users
    UNION
    SELECT user_id, prosthesis_id FROM crm_snapshots
)
SELECT e.user_id, e.prosthesis_id,
       count(DISTINCT e.event_id) AS events,
       min(e.event_ts) AS first_event_ts,
       max(e.event_ts) AS last_event_ts
FROM telemetry_events e
WHERE NOT EXISTS (SELECT 1 FROM known k
                  WHERE k.user_id = e.user_id AND k.prosthesis_id = e.prosthesis_id)
GROUP BY 1, 2
