-- The CRM after applying every accepted change batch in ascending batch order.
WITH rejected AS (
    SELECT DISTINCT batch_id FROM (
        SELECT batch_id FROM crm_upserts GROUP BY batch_id, user_id, prosthesis_id HAVING count(*) > 1)
),
accepted AS (
    SELECT user_id, prosthesis_id, client_name, email, country,
           coalesce(updated_at, submitted_at) AS updated_at, batch_id
    FROM crm_upserts
    WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
),
final AS (
    SELECT * EXCLUDE (batch_id, r) FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, prosthesis_id ORDER BY batch_id DESC) AS r
        FROM accepted)
    WHERE r = 1
)
SELECT user_id, prosthesis_id, client_name, email, country, updated_at
FROM crm_users u
WHERE NOT EXISTS (SELECT 1 FROM final f WHERE f.user_id = u.user_id AND f.prosthesis_id = u.prosthesis_id)
UNION ALL
SELECT user_id, prosthesis_id, client_name, email, country, updated_at FROM final
