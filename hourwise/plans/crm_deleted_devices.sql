-- Staged devices no longer in the current CRM, with their last load.
SELECT s.user_id, s.prosthesis_id, s.load_seq AS last_load_seq, s.client_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, prosthesis_id ORDER BY load_seq DESC) AS r
    FROM crm_snapshots) s
WHERE s.r = 1
  AND NOT EXISTS (SELECT 1 FROM crm_users u
                  WHERE u.user_id = s.user_id AND u.prosthesis_id = s.prosthesis_id)
