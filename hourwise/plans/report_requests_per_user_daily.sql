-- Requests and distinct ranges per caller and day; a missing bound equals only another missing bound.
SELECT user_id, CAST(requested_at AS DATE) AS day, count(*) AS requests,
       count(DISTINCT coalesce(CAST(from_ts AS VARCHAR), '-') || '|' || coalesce(CAST(to_ts AS VARCHAR), '-'))
           AS distinct_ranges
FROM report_requests
GROUP BY 1, 2
