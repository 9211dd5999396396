WITH windowed AS (
    SELECT service,
           log_level,
           time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM stored_logs
)
SELECT service,
       window_start,
       count(*) AS logs,
       count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS errors,
       100 * errors / logs AS error_rate_pct
FROM windowed
GROUP BY service, window_start
HAVING errors >= 2 AND 4 * errors >= logs
