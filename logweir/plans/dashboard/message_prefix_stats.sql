SELECT count(*) AS logs,
       count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS errors,
       count(DISTINCT response_status) FILTER (response_status > 0) AS distinct_statuses,
       count(DISTINCT service) AS services
FROM stored_logs
WHERE starts_with(message, 'smoke_check')
