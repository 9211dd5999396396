CASE WHEN regexp_full_match(coalesce(message, ''), '[\t-\r\x85\p{Z}]*')
         THEN 'message is required'
     WHEN regexp_full_match(coalesce(service, ''), '[\t-\r\x85\p{Z}]*')
         THEN 'source.service is required'
     WHEN log_level <> '' AND ${trimmed_level} NOT IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')
         THEN 'logLevel is invalid'
     WHEN timestamp IS NULL
         THEN 'timestamp is required' END
