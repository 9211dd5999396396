WITH days AS (
    SELECT timestamp::DATE AS log_date,
           service,
           environment,
           count(*) AS logs,
           count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS errors,
           100 * errors / logs AS error_rate_pct,
           count(*) FILTER (response_status BETWEEN 400 AND 499) AS status_4xx,
           count(*) FILTER (response_status BETWEEN 500 AND 599) AS status_5xx,
           count(DISTINCT host) FILTER (host <> '') AS hosts,
           quantile_cont(response_duration_ms, 0.95) FILTER (response_duration_ms > 0) AS p95_ms
    FROM stored_logs
    GROUP BY log_date, service, environment
)
SELECT today.*, coalesce(earlier.logs, 0) AS logs_week_before
FROM days AS today
LEFT JOIN days AS earlier
  ON earlier.log_date = today.log_date - 7
 AND earlier.service = today.service
 AND earlier.environment = today.environment
