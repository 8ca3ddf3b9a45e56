-- The latest CRM version per device; load_seq is null for the current CRM.
WITH versions AS (
    SELECT load_seq, user_id, prosthesis_id, client_name, email, country, updated_at, 0 AS is_current
    FROM crm_snapshots
    UNION ALL
    SELECT NULL, user_id, prosthesis_id, client_name, email, country, updated_at, 1
    FROM crm_users
)
SELECT load_seq, user_id, prosthesis_id, client_name, email, country, updated_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, prosthesis_id
        ORDER BY date_trunc('second', updated_at) DESC NULLS LAST, is_current DESC, load_seq DESC NULLS LAST) AS rn
    FROM versions)
WHERE rn = 1
