SELECT environment,
       count(*) AS total_logs,
       count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS errors,
       100 * errors / total_logs AS error_rate_pct,
       count(DISTINCT service) AS active_services,
       count(DISTINCT response_status) FILTER (response_status > 0) AS distinct_statuses
FROM stored_logs
GROUP BY environment
