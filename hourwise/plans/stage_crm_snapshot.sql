-- CRM staging after appending the current CRM as the next load at 2025-05-01 00:05.
SELECT load_seq, loaded_at, user_id, prosthesis_id, client_name, email, country, updated_at
FROM crm_snapshots
UNION ALL
SELECT (SELECT coalesce(max(load_seq), 0) + 1 FROM crm_snapshots),
       TIMESTAMP '2025-05-01 00:05:00',
       user_id, prosthesis_id, client_name,
       coalesce(email, ''), coalesce(country, ''),
       date_trunc('second', updated_at)
FROM crm_users
