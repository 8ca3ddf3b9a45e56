-- Every delivered event_type spelling with its row and event counts.
SELECT event_type,
       count(*) AS row_count,
       count(DISTINCT event_id) AS events,
       coalesce(event_type IN ('movement', 'error', 'other'), false) AS canonical
FROM telemetry_events
GROUP BY 1
