SELECT service,
       (row_number() OVER (
           PARTITION BY service ORDER BY timestamp DESC, id DESC, host, log_level, message
       ))::INT AS place,
       timestamp, id, host, log_level, message
FROM stored_logs
WHERE log_level IN ('ERROR', 'FATAL')
QUALIFY place <= 10
