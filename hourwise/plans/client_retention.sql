-- Clients of each first week that are active in a later one.
WITH events AS ({events}),
active AS (
    SELECT DISTINCT lower(trim(user_id, ' ' || chr(9) || chr(10) || chr(13))) AS client,
           CAST(date_trunc('week', received_at) AS DATE) AS week
    FROM events
),
first AS (SELECT client, min(week) AS cohort_week FROM active GROUP BY client),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY cohort_week)
SELECT cohort_week, week, cohort_size, count(*) AS active_clients, count(*) / cohort_size AS share
FROM active JOIN first USING (client) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
