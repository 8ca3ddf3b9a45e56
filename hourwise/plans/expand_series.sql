-- A demo feed: 120 readings per CRM device row, one per minute before 2025-05-01 00:00.
SELECT c.user_id, c.prosthesis_id,
       CAST(s.i AS INTEGER) AS i,
       TIMESTAMP '2025-05-01 00:00:00' - to_minutes(s.i) AS event_ts,
       CASE WHEN s.i % 17 = 0 THEN 'error' WHEN s.i % 3 = 0 THEN 'movement' ELSE 'other' END AS event_type,
       CAST(50 + s.i % 20 AS DOUBLE) AS signal_level,
       CAST(10 + s.i % 7 AS DOUBLE) AS noise_level,
       CAST(100 - s.i % 30 AS INTEGER) AS battery_level
FROM crm_users c
CROSS JOIN (SELECT range AS i FROM range(1, 121)) s
