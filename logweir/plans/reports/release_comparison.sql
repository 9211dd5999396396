WITH releases AS (
    SELECT service,
           attrs['service.version'] AS version,
           min(ingested_at) AS first_seen,
           count(*) AS logs,
           100 * count(*) FILTER (log_level IN ('ERROR', 'FATAL')) / count(*) AS error_rate_pct,
           quantile_cont(response_duration_ms, 0.95) FILTER (response_duration_ms > 0) AS p95_ms
    FROM stored_logs
    WHERE attrs['service.version'] <> ''
    GROUP BY ALL
)
SELECT *,
       lag(version) OVER history AS previous_version,
       lag(error_rate_pct) OVER history AS previous_error_rate_pct,
       lag(p95_ms) OVER history AS previous_p95_ms
FROM releases
WINDOW history AS (PARTITION BY service ORDER BY first_seen, version)
