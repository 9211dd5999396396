WITH RECURSIVE logs AS (
    SELECT request_id, attrs['traceId'] AS trace_id, log_level IN ('ERROR', 'FATAL') AS is_error
    FROM stored_logs
    WHERE request_id NOT IN ('', '-')
), traced AS MATERIALIZED (
    SELECT DISTINCT request_id, trace_id FROM logs WHERE regexp_matches(trace_id, '[^0]')
), reachable AS (
    SELECT DISTINCT request_id, request_id AS other_id FROM logs
    UNION
    SELECT reachable.request_id, onward.request_id
    FROM reachable
    JOIN traced AS here ON here.request_id = reachable.other_id
    JOIN traced AS onward USING (trace_id)
), requests AS (
    SELECT request_id, group_id, count(*) AS logs, count(*) FILTER (is_error) AS errors
    FROM logs
    JOIN (SELECT request_id, min(other_id) AS group_id FROM reachable GROUP BY ALL)
        USING (request_id)
    GROUP BY ALL
)
SELECT request_id,
       group_id,
       count(*) OVER whole AS group_requests,
       (sum(logs) OVER whole)::BIGINT AS group_logs,
       (sum(errors) OVER whole)::BIGINT AS group_errors
FROM requests
WINDOW whole AS (PARTITION BY group_id)
