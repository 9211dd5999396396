SELECT date_trunc('hour', timestamp) AS bucket, count(*) AS errors
FROM stored_logs
WHERE log_level IN ('ERROR', 'FATAL')
GROUP BY ALL
