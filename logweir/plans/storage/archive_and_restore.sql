SELECT * EXCLUDE (attrs, ingested_at)
         REPLACE (coalesce(nullif(${trimmed_level}, ''), 'INFO') AS log_level),
       ${attrs_as_text} AS attrs_text
FROM stored_logs
WHERE ${first_broken_rule} IS NULL
