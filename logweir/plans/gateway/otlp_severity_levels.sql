WITH resources AS (SELECT request_no, unnest(resource_logs) AS resource FROM otlp_exports),
scopes AS (SELECT request_no, unnest(resource.scope_logs) AS scope FROM resources),
log_records AS (SELECT request_no, unnest(scope.log_records) AS record FROM scopes),
severities AS (
    SELECT coalesce(record.severity_text, '') AS severity_text,
           coalesce(record.severity_number, 0) AS severity_number,
           count(*) AS records,
           count(DISTINCT request_no) AS requests
    FROM log_records
    GROUP BY ALL
)
SELECT severity_text,
       severity_number,
       CASE WHEN severity_text <> '' THEN coalesce(nullif(upper(regexp_replace(
                severity_text, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')), ''), 'INFO')
            WHEN severity_number >= 21 THEN 'FATAL'
            WHEN severity_number >= 17 THEN 'ERROR'
            WHEN severity_number >= 13 THEN 'WARN'
            WHEN severity_number BETWEEN 5 AND 8 THEN 'DEBUG'
            ELSE 'INFO' END AS log_level,
       log_level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') AS known,
       records,
       requests
FROM severities
