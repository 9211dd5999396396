WITH instants AS (
    SELECT client_ip, user_agent, timestamp, count(*) AS requests,
           count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS failed,
           list(service) AS services, min(request_path) AS path,
           timestamp > INTERVAL 30 MINUTE
               + lag(timestamp) OVER (PARTITION BY client_ip, user_agent ORDER BY timestamp) AS new
    FROM stored_logs
    WHERE client_ip <> '' AND response_status > 0
    GROUP BY client_ip, user_agent, timestamp
), numbered AS (
    SELECT *, count(*) FILTER (new)
        OVER (PARTITION BY client_ip, user_agent ORDER BY timestamp) AS session_no
    FROM instants
)
SELECT client_ip, user_agent, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       sum(requests)::bigint AS requests, sum(failed)::bigint AS errors,
       len(list_distinct(flatten(list(services)))) AS services,
       arg_min(path, timestamp) AS entry_path, arg_max(path, timestamp) AS exit_path,
       arg_max(failed, timestamp) > 0 AS ended_in_error
FROM numbered
GROUP BY client_ip, user_agent, session_no
