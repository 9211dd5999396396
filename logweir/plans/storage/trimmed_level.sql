upper(regexp_replace(log_level, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'))
