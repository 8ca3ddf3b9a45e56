-- Classification of every report request.
SELECT request_id,
       CASE WHEN user_id = '' THEN 'empty_user'
            WHEN format IS NOT NULL AND format NOT IN ('json', 'csv') THEN 'bad_format'
            WHEN from_ts IS NOT NULL AND to_ts IS NOT NULL AND from_ts > to_ts THEN 'empty_range'
            ELSE 'ok' END AS status,
       CASE WHEN user_id = '' THEN NULL
            WHEN format IS NOT NULL AND format NOT IN ('json', 'csv') THEN NULL
            ELSE coalesce(format, 'json') END AS effective_format
FROM report_requests
