SELECT timestamp, id, service, host, log_level, message
FROM stored_logs
WHERE contains(lower(message), 'timeout')
