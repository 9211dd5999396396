SELECT (row_number() OVER (
           ORDER BY timestamp DESC, id DESC,
                    service, host, log_level, message, request_path, response_status
       ))::INT AS place,
       timestamp, id, service, host, log_level, message, request_path, response_status
FROM stored_logs
WHERE log_level IN ('ERROR', 'FATAL')
QUALIFY place <= 100
