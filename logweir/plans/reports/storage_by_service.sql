WITH sized AS (
    SELECT service,
           log_level,
           strlen(concat(
               log_level, message, service, host, environment, request_id, client_ip, user_agent,
               request_method, request_path,
               array_to_string(map_keys(attrs) || map_values(attrs), '')
           )) AS size
    FROM stored_logs
)
SELECT ['level', 'service', NULL, 'all'][grouping(service, log_level) + 1] AS grain,
       coalesce(service, '') AS service,
       coalesce(log_level, '') AS log_level,
       count(*) AS logs,
       coalesce(sum(size), 0)::BIGINT AS text_bytes,
       coalesce(100 * sum(size) / nullif(max(sum(size)) OVER (), 0), 0) AS share_pct
FROM sized
GROUP BY ROLLUP (service, log_level)
