-- The latest CRM version of every device after each load; the current CRM is the last load.
WITH versions AS (
    SELECT load_seq, user_id, prosthesis_id, client_name, coalesce(email, '') AS email,
           coalesce(country, '') AS country, date_trunc('second', updated_at) AS updated_at
    FROM crm_snapshots
    UNION ALL
    SELECT (SELECT coalesce(max(load_seq), 0) + 1 FROM crm_snapshots), user_id, prosthesis_id, client_name,
           coalesce(email, ''), coalesce(country, ''), date_trunc('second', updated_at)
    FROM crm_users
)
SELECT l.load_seq AS as_of_load, v.user_id, v.prosthesis_id, v.load_seq, v.client_name, v.email, v.country,
       v.updated_at
FROM (SELECT DISTINCT load_seq FROM versions) l JOIN versions v ON v.load_seq <= l.load_seq
QUALIFY row_number() OVER (
    PARTITION BY l.load_seq, v.user_id, v.prosthesis_id ORDER BY v.updated_at DESC NULLS LAST, v.load_seq DESC
) = 1
