-- The one closest CRM owner of the same device, at most two edits away.
WITH events AS ({events}),
pairs AS (
    SELECT user_id, prosthesis_id, count(*) AS events FROM events
    WHERE user_id NOT IN (SELECT user_id FROM crm_users) GROUP BY ALL
),
near AS (
    SELECT DISTINCT p.*, c.user_id AS crm_user_id, levenshtein(p.user_id, c.user_id) AS edits
    FROM pairs p JOIN crm_users c ON c.prosthesis_id = p.prosthesis_id
    WHERE levenshtein(p.user_id, c.user_id) <= 2
)
SELECT user_id, prosthesis_id, min(crm_user_id) AS crm_user_id, CAST(edits AS INT) AS edits, events
FROM near
GROUP BY user_id, prosthesis_id, edits, events
HAVING count(*) = 1 AND edits = (SELECT min(edits) FROM near n WHERE n.user_id = near.user_id AND n.prosthesis_id = near.prosthesis_id)
