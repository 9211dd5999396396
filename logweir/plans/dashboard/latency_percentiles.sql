SELECT date_trunc('hour', timestamp) AS bucket,
       count(*) AS timed,
       quantile_cont(response_duration_ms, 0.5) AS p50_ms,
       quantile_cont(response_duration_ms, 0.95) AS p95_ms,
       quantile_cont(response_duration_ms, 0.99) AS p99_ms
FROM stored_logs
WHERE response_duration_ms > 0
GROUP BY ALL
