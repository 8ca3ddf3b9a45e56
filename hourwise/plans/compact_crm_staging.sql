-- One row per device: the whole latest staged version, ties to the later load.
SELECT load_seq, loaded_at, user_id, prosthesis_id, client_name, email, country, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, prosthesis_id
        ORDER BY date_trunc('second', updated_at) DESC NULLS LAST, load_seq DESC) AS r
    FROM crm_snapshots)
WHERE r = 1
