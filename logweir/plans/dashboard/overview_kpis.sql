SELECT count(*) AS total_logs,
       count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS errors,
       coalesce(100 * errors / nullif(total_logs, 0), 0) AS error_rate_pct,
       quantile_cont(response_duration_ms, 0.95) FILTER (response_duration_ms > 0) AS p95_ms,
       count(DISTINCT service) AS active_services,
       count(DISTINCT response_status) FILTER (response_status > 0) AS distinct_statuses
FROM stored_logs
