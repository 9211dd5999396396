SELECT view_id, timestamp, id, service, host, log_level, message
FROM (${../dashboard/logs_by_view})
