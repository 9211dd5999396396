SELECT timestamp::DATE AS log_date,
       service,
       count(*) AS logs,
       min(timestamp) AS first_time,
       max(timestamp) AS last_time,
       max(ingested_at) AS last_ingested_at,
       max(id) AS max_id,
       sum(strlen(message))::BIGINT AS message_bytes,
       sum(cardinality(attrs))::BIGINT AS attr_entries
FROM stored_logs
GROUP BY ALL
