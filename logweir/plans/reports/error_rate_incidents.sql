WITH windows AS (
    SELECT service,
           time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
           count(*) AS logs,
           count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS errors
    FROM stored_logs
    GROUP BY ALL
), alarming AS (
    SELECT *,
           lag(window_start) OVER (PARTITION BY service ORDER BY window_start)
               IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS starts_run
    FROM windows
    WHERE errors >= 2 AND 4 * errors >= logs
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY service ORDER BY window_start) AS run_no
    FROM alarming
)
SELECT service,
       min(window_start) AS started_at,
       max(window_start) + INTERVAL 5 MINUTE AS ended_at,
       sum(logs)::BIGINT AS logs,
       sum(errors)::BIGINT AS errors,
       max(100 * errors / logs) AS peak_error_rate_pct
FROM runs
GROUP BY service, run_no
