SELECT count(*) AS logs,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM stored_logs
WHERE message = 'smoke_check ok'
