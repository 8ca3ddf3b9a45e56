-- Devices added, removed or changed between each load and the one before it.
WITH cur AS (SELECT * FROM crm_snapshots),
prev AS (SELECT load_seq + 1 AS load_seq, user_id, prosthesis_id, client_name, email, country, updated_at
         FROM crm_snapshots),
loads AS (SELECT DISTINCT load_seq FROM crm_snapshots
          WHERE load_seq > (SELECT min(load_seq) FROM crm_snapshots)),
joined AS (
    SELECT coalesce(c.load_seq, p.load_seq) AS load_seq,
           coalesce(c.user_id, p.user_id) AS user_id,
           coalesce(c.prosthesis_id, p.prosthesis_id) AS prosthesis_id,
           CASE WHEN p.user_id IS NULL THEN 'added'
                WHEN c.user_id IS NULL THEN 'removed'
                WHEN c.client_name IS DISTINCT FROM p.client_name
                  OR c.email IS DISTINCT FROM p.email
                  OR c.country IS DISTINCT FROM p.country
                  OR c.updated_at IS DISTINCT FROM p.updated_at THEN 'changed'
           END AS change
    FROM cur c
    FULL OUTER JOIN prev p
      ON c.load_seq = p.load_seq AND c.user_id = p.user_id AND c.prosthesis_id = p.prosthesis_id
)
SELECT load_seq, user_id, prosthesis_id, change
FROM joined
WHERE change IS NOT NULL AND load_seq IN (SELECT load_seq FROM loads)
