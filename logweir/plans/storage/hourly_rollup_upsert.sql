SELECT date_trunc('hour', timestamp) AS bucket,
       service,
       log_level,
       count(*) AS logs,
       count(*) FILTER (response_duration_ms > 0) AS timed,
       sum(response_duration_ms) FILTER (response_duration_ms > 0) AS duration_sum_ms,
       max(response_duration_ms) FILTER (response_duration_ms > 0) AS duration_max_ms
FROM stored_logs
GROUP BY ALL
