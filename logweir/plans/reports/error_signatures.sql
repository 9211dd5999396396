SELECT service,
       regexp_replace(headline, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS signature,
       count(*) AS errors,
       count(DISTINCT host) FILTER (host <> '') AS hosts,
       min(headline) AS example,
       min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen,
       min(ingested_at) >= TIMESTAMPTZ '2025-03-29 00:00:00+00' AS is_new
FROM (SELECT *, split_part(message, chr(10), 1) AS headline FROM stored_logs)
WHERE log_level IN ('ERROR', 'FATAL')
GROUP BY ALL
