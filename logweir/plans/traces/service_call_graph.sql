WITH spans AS (${spans})
SELECT parent.service AS caller,
       child.service AS callee,
       count(*) AS calls,
       count(*) FILTER (child.failed) AS failed_calls,
       count(DISTINCT child.trace_id) AS traces
FROM spans AS child
JOIN spans AS parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_id
WHERE child.parent_id <> child.span_id
GROUP BY ALL
