-- Totals by country, event type and day with every subtotal.
WITH events AS ({events}),
crm AS ({latest_crm})
SELECT coalesce(c.country, '') AS country,
       CASE WHEN lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13))) IN ('movement', 'error')
            THEN lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13))) ELSE 'other' END AS event_type,
       CAST(event_ts AS DATE) AS day,
       count(DISTINCT (e.user_id, e.prosthesis_id)) AS devices,
       count(*) AS events,
       count(*) FILTER (WHERE battery_level < 15) AS battery_low
FROM events e LEFT JOIN crm c ON e.user_id = c.user_id AND e.prosthesis_id = c.prosthesis_id
GROUP BY CUBE (1, 2, 3)
