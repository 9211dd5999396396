SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, log_level, count(*) AS logs
FROM stored_logs
GROUP BY ALL
