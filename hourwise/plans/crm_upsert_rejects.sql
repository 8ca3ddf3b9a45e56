-- Change batches that repeat a device key.
WITH per_key AS (
    SELECT batch_id, user_id, prosthesis_id, count(*) AS n
    FROM crm_upserts GROUP BY 1, 2, 3
)
SELECT batch_id, sum(n)::BIGINT AS batch_rows, count(*) FILTER (WHERE n > 1) AS repeated_keys
FROM per_key
GROUP BY 1
HAVING count(*) FILTER (WHERE n > 1) > 0
