WITH selected AS MATERIALIZED (
    SELECT view_id, service, log_level, response_status, request_path,
           strftime(timestamp, '%Y-%m-%d %H:00') AS bucket,
           log_level IN ('ERROR', 'FATAL') AS is_error,
           CASE WHEN response_duration_ms > 0 THEN response_duration_ms END AS duration
    FROM (${logs_by_view})
), totals AS (
    SELECT view_id,
           count(service) AS logs,
           count(*) FILTER (is_error) AS errors,
           quantile_cont(duration, 0.95) AS p95_ms,
           count(DISTINCT service) AS services
    FROM dashboard_views LEFT JOIN selected USING (view_id)
    GROUP BY view_id
), latency AS (
    SELECT view_id, bucket, quantile_cont(duration, [0.5, 0.95, 0.99]) AS percentiles
    FROM selected
    WHERE duration IS NOT NULL
    GROUP BY ALL
)
SELECT view_id, 'overview_kpis' AS panel, '' AS bucket,
       unnest(['total_logs', 'errors', 'error_rate_pct', 'p95_ms', 'active_services']) AS series,
       unnest([logs, errors, coalesce(100 * errors / nullif(logs, 0), 0), p95_ms, services]) AS value
FROM totals
UNION ALL
SELECT view_id, 'volume_by_level', bucket, log_level, count(*) FROM selected GROUP BY ALL
UNION ALL
SELECT view_id, 'errors_over_time', bucket, 'errors', count(*)
FROM selected WHERE is_error GROUP BY ALL
UNION ALL
SELECT view_id, 'top_services', '', service, count(*)
FROM selected GROUP BY view_id, service
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, service) <= 10
UNION ALL
SELECT view_id, 'http_status_counts', '', response_status::VARCHAR, count(*)
FROM selected WHERE response_status > 0 GROUP BY ALL
UNION ALL
SELECT view_id, 'latency_percentiles', bucket,
       unnest(['p50_ms', 'p95_ms', 'p99_ms']), unnest(percentiles)
FROM latency
UNION ALL
SELECT view_id, 'slowest_paths', '', request_path, quantile_cont(duration, 0.95) AS p95_ms
FROM selected WHERE request_path <> '' AND duration IS NOT NULL GROUP BY view_id, request_path
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY round(p95_ms, 6) DESC, request_path) <= 10
UNION ALL
SELECT view_id, 'recent_errors', '', 'rows', least(errors, 100) FROM totals
UNION ALL
SELECT view_id, 'log_viewer', '', 'rows', least(logs, 100) FROM totals
