SELECT date_trunc('hour', timestamp) AS bucket, log_level, count(*) AS logs
FROM stored_logs
GROUP BY ALL
