-- Daily request load per requested format.
SELECT CAST(requested_at AS DATE) AS day, format, count(*) AS requests, count(DISTINCT user_id) AS users
FROM report_requests
GROUP BY 1, 2
