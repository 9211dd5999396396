SELECT service,
       host,
       count(*) OVER sender AS logs,
       timestamp AS last_time,
       log_level AS last_level,
       message AS last_message,
       max(timestamp) FILTER (log_level IN ('ERROR', 'FATAL')) OVER sender AS last_error_at
FROM stored_logs
WHERE host <> ''
WINDOW sender AS (PARTITION BY service, host)
QUALIFY row_number() OVER (sender ORDER BY timestamp DESC, id DESC, log_level, message) = 1
