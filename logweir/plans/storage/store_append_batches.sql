SELECT timestamp::DATE AS log_date,
       date_trunc('millisecond', timestamp) AS timestamp,
       coalesce(id, 0) AS id,
       coalesce(log_level, '') AS log_level,
       message,
       service,
       coalesce(host, '') AS host,
       coalesce(environment, '') AS environment,
       coalesce(request_id, '') AS request_id,
       coalesce(client_ip, '') AS client_ip,
       coalesce(user_agent, '') AS user_agent,
       coalesce(request_method, '') AS request_method,
       coalesce(request_path, '') AS request_path,
       coalesce(response_status, 0) AS response_status,
       coalesce(response_duration_ms, 0) AS response_duration_ms,
       ${attrs_as_text} AS attrs_text
FROM event_batches
WHERE batch_no NOT IN (SELECT batch_no FROM event_batches WHERE ${first_broken_rule} IS NOT NULL)
