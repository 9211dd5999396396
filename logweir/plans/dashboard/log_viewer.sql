SELECT view_id,
       (row_number() OVER (
           PARTITION BY view_id
           ORDER BY timestamp DESC, id DESC, service, environment, host, log_level, message
       ))::INT AS place,
       strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS time_text,
       id, service, environment, host, log_level, message
FROM (${logs_by_view})
QUALIFY place <= 100
