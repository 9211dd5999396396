WITH logs AS (
    SELECT *,
           log_level IN ('ERROR', 'FATAL') AS is_error,
           row_number() OVER (PARTITION BY request_id, service ORDER BY timestamp) = 1 AS enters
    FROM stored_logs
    WHERE request_id NOT IN ('', '-')
)
SELECT request_id,
       count(*) AS logs,
       count(*) FILTER (is_error) AS errors,
       min(timestamp) AS started_at,
       max(timestamp) AS ended_at,
       string_agg(service, '>' ORDER BY timestamp, service) FILTER (enters) AS service_path,
       first(service ORDER BY timestamp, service) FILTER (is_error) AS first_error_service
FROM logs
GROUP BY request_id
