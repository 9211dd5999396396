WITH fatals AS (
    SELECT DISTINCT host, service, timestamp AS fatal_at
    FROM stored_logs
    WHERE log_level = 'FATAL' AND host <> ''
)
SELECT f.host,
       f.service,
       f.fatal_at,
       count(l.host) AS logs_before,
       count(*) FILTER (l.log_level = 'WARN') AS warnings_before,
       count(*) FILTER (l.log_level IN ('ERROR', 'FATAL')) AS errors_before,
       max(l.timestamp) AS last_time,
       first(l.message ORDER BY l.timestamp DESC, l.message) AS last_message
FROM fatals AS f
LEFT JOIN stored_logs AS l
  ON l.host = f.host AND l.timestamp >= f.fatal_at - INTERVAL 5 MINUTE AND l.timestamp < f.fatal_at
GROUP BY ALL
