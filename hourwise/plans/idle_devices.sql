-- CRM devices that never sent an event.
SELECT c.user_id, c.prosthesis_id, c.client_name, c.updated_at
FROM crm_users c
WHERE NOT EXISTS (SELECT 1 FROM telemetry_events e
                  WHERE e.user_id = c.user_id AND e.prosthesis_id = c.prosthesis_id)
