-- The details known after every load, joined into periods; each event looks its period up.
WITH events AS ({events}),
times AS (SELECT DISTINCT user_id, prosthesis_id, loaded_at FROM crm_snapshots),
known AS (
    SELECT t.user_id, t.prosthesis_id, t.loaded_at,
           arg_max([s.client_name, coalesce(s.email, ''), coalesce(s.country, '')],
                   (date_trunc('second', s.updated_at), s.load_seq)) AS details
    FROM times t JOIN crm_snapshots s
      ON s.user_id = t.user_id AND s.prosthesis_id = t.prosthesis_id AND s.loaded_at <= t.loaded_at
    GROUP BY ALL
),
starts AS (
    SELECT * FROM known
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY user_id, prosthesis_id ORDER BY loaded_at)
),
later AS (
    SELECT user_id, prosthesis_id, row_number() OVER device AS period, loaded_at AS valid_from,
           lead(loaded_at) OVER device AS valid_to, details
    FROM starts WINDOW device AS (PARTITION BY user_id, prosthesis_id ORDER BY loaded_at)
),
pairs AS (SELECT user_id, prosthesis_id FROM crm_snapshots UNION SELECT user_id, prosthesis_id FROM events),
periods AS (
    SELECT * FROM later
    UNION ALL
    SELECT user_id, prosthesis_id, 0, NULL, (SELECT min(valid_from) FROM later l WHERE l.user_id = p.user_id AND l.prosthesis_id = p.prosthesis_id), ['', '', '']
    FROM pairs p
)
SELECT p.user_id, p.prosthesis_id, CAST(period AS INT) AS period, valid_from, valid_to,
       details[1] AS client_name, details[2] AS email, details[3] AS country,
       count(e.event_id) AS events, count(e.event_id) FILTER (WHERE e.event_type = 'error') AS errors
FROM periods p LEFT JOIN events e ON e.user_id = p.user_id AND e.prosthesis_id = p.prosthesis_id
 AND (valid_from IS NULL OR e.event_ts >= valid_from) AND (valid_to IS NULL OR e.event_ts < valid_to)
GROUP BY ALL
