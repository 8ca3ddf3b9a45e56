-- Runs whose interval is not one aligned hour.
SELECT run_id, run_type, data_interval_start, data_interval_end,
       CASE WHEN data_interval_start <> date_trunc('hour', data_interval_start) THEN 'unaligned'
            ELSE 'not_one_hour' END AS problem
FROM etl_runs
WHERE data_interval_start <> date_trunc('hour', data_interval_start)
   OR data_interval_end <> data_interval_start + INTERVAL 1 HOUR
