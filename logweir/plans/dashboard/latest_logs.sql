SELECT (row_number() OVER (
           ORDER BY timestamp DESC, id DESC, service, log_level, message
       ))::INT AS place,
       timestamp, service, log_level, message
FROM stored_logs
QUALIFY place <= 10
