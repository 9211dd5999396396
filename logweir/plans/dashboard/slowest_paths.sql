WITH paths AS (
    SELECT request_path,
           count(*) AS timed,
           avg(response_duration_ms) AS avg_ms,
           quantile_cont(response_duration_ms, 0.95) AS p95_ms
    FROM stored_logs
    WHERE request_path <> '' AND response_duration_ms > 0
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(p95_ms, 6) DESC, request_path))::INT AS place, *
FROM paths
QUALIFY place <= 10
