SELECT attrs['traceId'] AS trace_id,
       attrs['spanId'] AS span_id,
       min(service) AS service,
       min(nullif(attrs['parentSpanId'], '')) AS parent_id,
       bool_or(log_level IN ('ERROR', 'FATAL')) AS failed
FROM stored_logs
WHERE regexp_matches(attrs['traceId'], '[^0]') AND attrs['spanId'] <> ''
GROUP BY ALL
