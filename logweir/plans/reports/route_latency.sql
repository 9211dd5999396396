SELECT service,
       upper(request_method) AS method,
       array_to_string(list_transform(
           string_split(split_part(request_path, '?', 1), '/'),
           lambda part: if(regexp_full_match(part, '[0-9]+|[0-9a-fA-F]{8,}'), ':id', part)
       ), '/') AS route,
       count(*) AS logs,
       count(DISTINCT request_path) AS paths,
       count(*) FILTER (response_status BETWEEN 500 AND 599) AS status_5xx,
       quantile_cont(response_duration_ms, 0.5) FILTER (response_duration_ms > 0) AS p50_ms,
       quantile_cont(response_duration_ms, 0.95) FILTER (response_duration_ms > 0) AS p95_ms
FROM stored_logs
WHERE request_path <> ''
GROUP BY ALL
